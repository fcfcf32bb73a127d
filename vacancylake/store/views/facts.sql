-- The common tables of all marts: the open vacancies, their pay in whole cents if it is in RUB per month, and the rest.
state AS (SELECT * FROM ${state}),
job_roles AS (SELECT job_roles.* FROM state WHERE table_name = 'job_roles'),
skills AS (SELECT skills.* FROM state WHERE table_name = 'skills'),
links AS (SELECT vacancy_skills.* FROM state WHERE table_name = 'vacancy_skills'),
postings AS (
    SELECT id AS vacancy_id, role_id, seniority_level, month_start
    FROM (SELECT vacancies.* FROM state WHERE table_name = 'vacancies')
    WHERE is_active AND id IS NOT NULL AND role_id IS NOT NULL AND seniority_level IS NOT NULL
),
pay AS (
    SELECT vacancy_id, bigint(100 * coalesce(round((salary_from + salary_to) / 2, 2), salary_from, salary_to)) AS cents
    FROM (SELECT salary_info.* FROM state WHERE table_name = 'salary_info')
    WHERE currency_code = 'RUB' AND salary_period = 'month' AND coalesce(salary_from, salary_to) IS NOT NULL
)
