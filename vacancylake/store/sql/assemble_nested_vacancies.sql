SELECT v.id AS vacancy_id, v.source_name, source_vacancy_id, title, role_code, role_name, seniority_level, is_active,
       (
           SELECT struct_pack(
               salary_from, salary_to,
               salary_mid := coalesce(round((salary_from + salary_to) * 0.5, 2), salary_from, salary_to)::DECIMAL(12, 2),
               currency_code, gross_type, salary_period
           )
           FROM salary_info s WHERE s.vacancy_id = v.id
       ) AS salary,
       (
           SELECT coalesce(list(struct_pack(skill_slug, skill_name, is_required, match_source) ORDER BY skill_slug), [])
           FROM vacancy_skills l JOIN skills s ON s.id = l.skill_id WHERE l.vacancy_id = v.id
       ) AS skill_list,
       (SELECT m.parser_version FROM raw_source_metadata m WHERE m.vacancy_id = v.id) AS parser_version
FROM vacancies v JOIN job_roles r ON r.id = v.role_id
