WITH counts AS (SELECT seniority_level, role_code, skill_slug, count(*) AS n FROM ${open_mentions} GROUP BY ALL),
cohorts AS (
    FROM (SELECT seniority_level, role_code, count(*) AS size FROM ${open_vacancies} GROUP BY ALL)
    NATURAL JOIN (SELECT seniority_level, role_code, sqrt(sum(n * n)) AS norm FROM counts GROUP BY ALL)
)
SELECT a.seniority_level, a.role_code AS from_role, b.role_code AS to_role,
       sum(coalesce(held.n, 0) * b.n) / max(a.norm * b.norm) AS similarity,
       count(held.n) AS common_skills,
       first(b.skill_slug ORDER BY b.n * a.size - coalesce(held.n, 0) * b.size DESC, b.skill_slug) AS gap_skill
FROM cohorts a
JOIN (FROM cohorts NATURAL JOIN counts) b ON b.seniority_level = a.seniority_level AND b.role_code <> a.role_code
LEFT JOIN counts held
    ON held.seniority_level = a.seniority_level AND held.role_code = a.role_code AND held.skill_slug = b.skill_slug
GROUP BY ALL
