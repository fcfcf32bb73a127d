SELECT month_start, role_code, role_name, seniority_level, skill_slug, skill_name, vacancy_count,
       (20000 * vacancy_count + size) // (2 * size) / 1e4 AS vacancy_share
FROM (
    SELECT month_start, role_code, role_name, seniority_level, skill_slug, skill_name, count(*) AS vacancy_count
    FROM ${open_mentions} GROUP BY ALL
)
NATURAL JOIN (SELECT month_start, role_code, seniority_level, count(*) AS size FROM ${open_vacancies} GROUP BY ALL)
