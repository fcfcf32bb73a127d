-- Here and elsewhere, (20000 * n + d) // (2 * d) / 1e4 is n / d rounded half up to four places.
SELECT role_code, role_name, seniority_level, skill_slug, skill_name, vacancy_count,
       (20000 * vacancy_count + size) // (2 * size) / 1e4 AS vacancy_share,
       row_number() OVER ranking AS skill_rank
FROM (
    SELECT role_code, role_name, seniority_level, skill_slug, skill_name, count(*) AS vacancy_count
    FROM ${open_mentions} GROUP BY ALL
)
NATURAL JOIN (SELECT role_code, seniority_level, count(*) AS size FROM ${open_vacancies} GROUP BY ALL)
WINDOW ranking AS (PARTITION BY role_code, seniority_level ORDER BY vacancy_count DESC, skill_name, skill_slug)
