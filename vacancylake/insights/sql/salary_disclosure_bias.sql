SELECT role_code, seniority_level, skill_slug,
       held AS vacancies_with_skill, size - held AS vacancies_without_skill,
       (20000 * held_priced + held) // (2 * held) / 1e4 AS coverage_with_skill,
       (20000 * (priced - held_priced) + size - held) // (2 * (size - held)) / 1e4 AS coverage_without_skill,
       round(coverage_with_skill - coverage_without_skill, 4) AS coverage_gap
FROM (
    SELECT role_code, seniority_level, skill_slug, count(*) AS held, count(cents) AS held_priced
    FROM ${open_mentions} GROUP BY ALL
)
NATURAL JOIN (
    SELECT role_code, seniority_level, count(*) AS size, count(cents) AS priced FROM ${open_vacancies} GROUP BY ALL
)
WHERE size > held
