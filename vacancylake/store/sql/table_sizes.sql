SELECT 'job_roles' AS table_name, count(*) AS row_count FROM job_roles
UNION ALL SELECT 'skills', count(*) FROM skills
UNION ALL SELECT 'vacancies', count(*) FROM vacancies
UNION ALL SELECT 'salary_info', count(*) FROM salary_info
UNION ALL SELECT 'vacancy_skills', count(*) FROM vacancy_skills
UNION ALL SELECT 'raw_source_metadata', count(*) FROM raw_source_metadata
