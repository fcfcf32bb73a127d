SELECT skill_slug, skill_name, row_number() OVER (ORDER BY lower(skill_name), skill_slug) AS row_no
FROM (SELECT DISTINCT skill_slug, skill_name FROM ${entry_level_ranking})
