SELECT grouping(v.role_code, v.source_name, v.country, v.work_format)::INTEGER AS rolled_up,
       coalesce(v.role_code, '(all)') AS role_code, coalesce(v.source_name, '(all)') AS source_name,
       coalesce(v.country, '(all)') AS country, coalesce(v.work_format, '(all)') AS work_format,
       count(*) AS vacancy_count, count(cents) AS salary_vacancies,
       (20000 * count(cents) + count(*)) // (2 * count(*)) / 1e4 AS salary_coverage,
       median(cents) / 100 AS median_salary_mid
FROM ${open_vacancies} v
GROUP BY CUBE (v.role_code, v.source_name, v.country, v.work_format)
HAVING count(*) > 0
