-- One row per element of a staged entry's skill list.
SELECT entry_id, source_name, source_vacancy_id,
       generate_subscripts(skill_list, 1) AS place, unnest(skill_list, recursive := true)
FROM staged_vacancies
