WITH lookups (table_name, column_name, value, found) AS (
    SELECT 'vacancies', 'role_id', role_id::VARCHAR, role_id IN (SELECT id FROM job_roles) FROM vacancies
    UNION ALL
    SELECT 'vacancy_skills', 'skill_id', skill_id::VARCHAR, skill_id IN (SELECT id FROM skills) FROM vacancy_skills
    UNION ALL
    SELECT child, 'vacancy_id', vacancy_id::VARCHAR, vacancy_id IN (SELECT id FROM vacancies)
    FROM (
        SELECT 'salary_info' AS child, vacancy_id FROM salary_info
        UNION ALL SELECT 'vacancy_skills', vacancy_id FROM vacancy_skills
        UNION ALL SELECT 'raw_source_metadata', vacancy_id FROM raw_source_metadata
    )
    UNION ALL
    SELECT 'staged_vacancies', 'role_code', role_code, role_code IN (SELECT role_code FROM job_roles)
    FROM staged_vacancies
    UNION ALL
    SELECT 'staged_vacancies', 'skill_slug', skill_slug, skill_slug IN (SELECT skill_slug FROM skills)
    FROM ${staged_links}
)
SELECT table_name, column_name, count(value) AS checked_rows, count(value) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT found) AS missing_values
FROM lookups GROUP BY ALL
