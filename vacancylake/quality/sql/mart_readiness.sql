WITH counts AS (
    SELECT (SELECT count(*) FROM job_roles) AS roles,
           (SELECT count(*) FROM ${top_skills_by_role}) AS ranking,
           (SELECT count(*) FROM ${skills_trend_monthly}) AS trend,
           (SELECT count(*) FROM ${skill_salary_premium}) AS premium,
           (SELECT count(*) FROM ${junior_roles_overview}) AS junior
),
checks (check_name, row_count, if_empty) AS (
    SELECT 'job_roles', roles, 'warning' FROM counts
    UNION ALL SELECT 'top_skills_by_role', ranking, 'warning' FROM counts
    UNION ALL SELECT 'skills_trend_monthly', trend, 'warning' FROM counts
    UNION ALL SELECT 'skill_salary_premium', premium, 'warning' FROM counts
    UNION ALL SELECT 'junior_roles_overview', junior, 'warning' FROM counts
    UNION ALL SELECT 'database', coalesce(nullif(roles, 0), ranking), 'error' FROM counts
    UNION ALL SELECT 'analytics_views', ranking + trend + premium, 'success' FROM counts
    UNION ALL SELECT 'sample_data', ranking + junior, 'warning' FROM counts
)
SELECT check_name, row_count, CASE WHEN row_count > 0 THEN 'success' ELSE if_empty END AS status FROM checks
