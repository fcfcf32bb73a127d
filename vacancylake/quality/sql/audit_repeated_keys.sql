WITH key_values (table_name, key_name, parts) AS (
    SELECT 'job_roles', 'id', [id::VARCHAR] FROM job_roles
    UNION ALL SELECT 'job_roles', 'role_code', [role_code] FROM job_roles
    UNION ALL SELECT 'job_roles', 'role_name', [role_name] FROM job_roles
    UNION ALL SELECT 'skills', 'id', [id::VARCHAR] FROM skills
    UNION ALL SELECT 'skills', 'skill_slug', [skill_slug] FROM skills
    UNION ALL SELECT 'vacancies', 'id', [id::VARCHAR] FROM vacancies
    UNION ALL SELECT 'vacancies', 'vacancy_key', [source_name, source_vacancy_id] FROM vacancies
    UNION ALL SELECT 'salary_info', 'vacancy_id', [vacancy_id::VARCHAR] FROM salary_info
    UNION ALL SELECT 'vacancy_skills', 'link', [vacancy_id::VARCHAR, skill_id::VARCHAR] FROM vacancy_skills
    UNION ALL SELECT 'raw_source_metadata', 'id', [id::VARCHAR] FROM raw_source_metadata
    UNION ALL SELECT 'raw_source_metadata', 'vacancy_id', [vacancy_id::VARCHAR] FROM raw_source_metadata
    UNION ALL SELECT 'staged_vacancies', 'entry_id', [entry_id::VARCHAR] FROM staged_vacancies
    UNION ALL SELECT 'staged_vacancies', 'vacancy_key', [source_name, source_vacancy_id] FROM staged_vacancies
    UNION ALL SELECT 'staged_vacancies', 'link', [source_name, source_vacancy_id, skill_slug] FROM ${staged_links}
),
occurrences AS (
    SELECT table_name, key_name, parts, count(*) FILTER (list_count(parts) = len(parts)) AS n
    FROM key_values GROUP BY ALL
)
SELECT table_name, key_name, sum(n)::BIGINT AS checked_rows, count(*) FILTER (n > 1) AS repeated_keys,
       (sum(n) - count(*) FILTER (n > 0))::BIGINT AS surplus_rows
FROM occurrences GROUP BY ALL
