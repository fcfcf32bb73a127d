SELECT 'role' AS kind, role_code AS option_code, role_name AS option_name, row_no FROM ${list_roles}
UNION ALL
SELECT 'skill', skill_slug, skill_name, row_no FROM ${skill_options}
UNION ALL
SELECT 'period', label, label, row_number() OVER (ORDER BY label)
FROM (SELECT DISTINCT strftime(month_start, '%Y-%m') AS label FROM ${preselected_trend})
