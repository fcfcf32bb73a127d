SELECT table_name AS object_name, 'table' AS object_type, 0::BIGINT AS rows_when_new, row_count FROM ${table_sizes}
UNION ALL SELECT 'top_skills_by_role', 'view', 0, count(*) FROM ${top_skills_by_role}
UNION ALL SELECT 'skills_trend_monthly', 'view', 0, count(*) FROM ${skills_trend_monthly}
UNION ALL SELECT 'role_skill_distribution', 'view', 0, count(*) FROM ${role_skill_distribution}
UNION ALL SELECT 'junior_roles_overview', 'view', 0, count(*) FROM ${junior_roles_overview}
UNION ALL SELECT 'skill_salary_premium', 'view', 0, count(*) FROM ${skill_salary_premium}
