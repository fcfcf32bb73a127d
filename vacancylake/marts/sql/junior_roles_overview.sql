SELECT role_code, role_name, seniority_level,
       count(*) AS total_vacancies,
       count(cents) AS salary_vacancies,
       (20000 * count(cents) + count(*)) // (2 * count(*)) / 1e4 AS salary_coverage,
       median(cents) / 100 AS median_salary_mid,
       (2 * sum(cents) + count(cents)) // nullif(2 * count(cents), 0) / 100 AS average_salary_mid
FROM ${open_vacancies}
WHERE seniority_level IN ('intern', 'junior')
GROUP BY ALL
