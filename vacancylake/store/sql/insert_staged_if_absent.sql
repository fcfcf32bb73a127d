-- A stored row is an offer without an entry_id, and comes before all others.
WITH stored AS ${assemble_nested_vacancies},
offers AS (
    SELECT source_name, source_vacancy_id, NULL AS entry_id, title, role_code, is_active,
           salary.salary_from, salary.salary_to, salary IS NOT NULL AS has_salary, parser_version IS NOT NULL AS has_raw
    FROM stored
    UNION ALL
    SELECT source_name, source_vacancy_id, entry_id, title, role_code, true,
           salary.salary_from, salary.salary_to, salary IS NOT NULL, lineage IS NOT NULL
    FROM ${sound_entries}
),
links AS (
    SELECT source_name, source_vacancy_id, skill_slug,
           first(is_required ORDER BY entry_id NULLS FIRST, place) AS is_required
    FROM (
        SELECT source_name, source_vacancy_id, unnest(skill_list, recursive := true) FROM stored
        UNION ALL BY NAME
        FROM ${staged_links} WHERE entry_id IN (SELECT entry_id FROM offers)
    )
    GROUP BY ALL
),
link_counts AS (
    SELECT source_name, source_vacancy_id, count(*) AS linked, count(*) FILTER (is_required) AS required
    FROM links GROUP BY ALL
)
SELECT source_name, source_vacancy_id, bool_and(entry_id IS NOT NULL) AS inserted,
       first(title ORDER BY entry_id NULLS FIRST) AS title,
       first(role_code ORDER BY entry_id NULLS FIRST) AS role_code,
       first(is_active ORDER BY entry_id NULLS FIRST) AS is_active,
       first(salary_from ORDER BY entry_id NULLS FIRST) FILTER (has_salary) AS salary_from,
       first(salary_to ORDER BY entry_id NULLS FIRST) FILTER (has_salary) AS salary_to,
       coalesce(max(linked), 0) AS link_count, coalesce(max(required), 0) AS required_count,
       bool_or(has_raw) AS has_raw
FROM offers NATURAL LEFT JOIN link_counts
GROUP BY ALL
