WITH closed AS (SELECT id FROM vacancies WHERE NOT is_active AND collected_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
losses (table_name, lost) AS (
    SELECT 'vacancies', count(*) FROM closed
    UNION ALL SELECT 'salary_info', count(*) FROM salary_info WHERE vacancy_id IN (FROM closed)
    UNION ALL SELECT 'vacancy_skills', count(*) FROM vacancy_skills WHERE vacancy_id IN (FROM closed)
    UNION ALL SELECT 'raw_source_metadata', count(*) FROM raw_source_metadata WHERE vacancy_id IN (FROM closed)
)
SELECT table_name, row_count AS rows_before, coalesce(lost, 0) AS rows_deleted, rows_before - rows_deleted AS rows_after
FROM ${table_sizes} NATURAL LEFT JOIN losses
