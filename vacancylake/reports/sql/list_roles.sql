SELECT row_number() OVER (ORDER BY role_name, role_code) AS row_no, role_code, role_name,
       count(vacancies.id) AS vacancy_count, count(*) FILTER (is_active) AS active_count
FROM job_roles LEFT JOIN vacancies ON role_id = job_roles.id
GROUP BY role_code, role_name
