SELECT row_number() OVER (ORDER BY seniority_level, total_vacancies DESC, role_code) AS row_no,
       role_code, role_name, seniority_level, total_vacancies, salary_vacancies,
       round(salary_coverage * 100, 2) AS coverage_pct, median_salary_mid,
       row_number() OVER (ORDER BY total_vacancies DESC, seniority_level, role_code) = 1 AS is_largest
FROM ${junior_roles_overview}
