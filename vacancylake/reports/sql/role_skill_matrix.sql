WITH ranking AS ${entry_level_ranking},
cells AS (
    SELECT *, unnest((SELECT list(DISTINCT role_code) FROM ranking)) AS role_code
    FROM (SELECT DISTINCT seniority_level, skill_slug, skill_name FROM ranking)
)
SELECT cells.*, job_roles.role_name, share_pct
FROM cells JOIN job_roles USING (role_code) LEFT JOIN ranking USING (seniority_level, skill_slug, role_code)
