SELECT role_code, role_name, seniority_level, skill_slug, skill_name, vacancy_count,
       vacancy_share AS skill_penetration_in_role,
       (20000 * vacancy_count + at_level) // (2 * at_level) / 1e4 AS role_share_of_skill,
       (20000 * required + vacancy_count) // (2 * vacancy_count) / 1e4 AS required_share
FROM ${top_skills_by_role}
NATURAL JOIN (SELECT seniority_level, skill_slug, count(*) AS at_level FROM ${open_mentions} GROUP BY ALL)
NATURAL JOIN (
    SELECT role_code, seniority_level, skill_slug, count(*) FILTER (is_required) AS required
    FROM ${open_mentions} GROUP BY ALL
)
