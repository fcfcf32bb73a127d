-- Medians are kept in half cents, which makes them whole numbers.
WITH priced AS (FROM ${open_vacancies} WHERE cents IS NOT NULL),
holders AS (
    SELECT role_code, role_name, seniority_level, skill_slug, skill_name,
           list(id) AS ids, (2 * median(cents))::BIGINT AS own
    FROM ${open_mentions} WHERE cents IS NOT NULL GROUP BY ALL
),
others AS (
    SELECT role_code, seniority_level, skill_slug, count(*) AS size, (2 * median(cents))::BIGINT AS base
    FROM holders JOIN priced USING (role_code, seniority_level)
    WHERE NOT list_contains(ids, id) GROUP BY ALL
)
SELECT role_code, role_name, seniority_level, skill_slug, skill_name,
       len(ids) AS vacancies_with_skill,
       size AS vacancies_without_skill,
       own / 200 AS median_salary_with_skill,
       base / 200 AS median_salary_without_skill,
       sign(own - base) * ((abs(own - base) + 1) // 2) / 100 AS salary_premium_abs,
       sign(own - base) * ((20000 * abs(own - base) + base) // nullif(2 * base, 0)) / 1e4 AS salary_premium_pct
FROM holders NATURAL JOIN others
