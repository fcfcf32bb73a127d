FROM (
    SELECT lower(company_name) AS employer, count(*) AS vacancy_count,
           count(DISTINCT (country, city)) FILTER (city IS NOT NULL) AS city_count,
           (20000 * count(*) FILTER (seniority_level IN ('intern', 'junior')) + count(*)) // (2 * count(*)) / 1e4
               AS entry_level_share,
           median(cents) / 100 AS median_salary_mid
    FROM ${open_vacancies} GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT employer, first(skill_slug ORDER BY n DESC, skill_slug) AS top_skill
    FROM (SELECT lower(company_name) AS employer, skill_slug, count(*) AS n FROM ${open_mentions} GROUP BY ALL)
    GROUP BY ALL
)
