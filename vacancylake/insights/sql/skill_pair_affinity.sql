WITH mentions AS (
    SELECT id, role_code, skill_slug, count(*) OVER (PARTITION BY role_code, skill_slug) AS n FROM ${open_mentions}
)
SELECT role_code, a.skill_slug AS skill_a, b.skill_slug AS skill_b, count(*) AS together,
       a.n AS count_a, b.n AS count_b, count(*) * max(size) / max(a.n * b.n) AS lift
FROM mentions a
JOIN mentions b USING (id, role_code)
JOIN (SELECT role_code, count(*) AS size FROM ${open_vacancies} GROUP BY ALL) USING (role_code)
WHERE a.skill_slug < b.skill_slug
GROUP BY ALL
