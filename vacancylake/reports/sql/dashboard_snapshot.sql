WITH options AS ${skill_options}
SELECT (SELECT count(*) FROM job_roles) AS role_count,
       count(*) AS top_rows,
       count(DISTINCT skill_slug) AS distinct_skills,
       first(skill_name ORDER BY role_code, seniority_level, skill_rank) AS top_skill,
       (SELECT string_agg(skill_slug, ',' ORDER BY row_no) FROM options WHERE row_no <= 3) AS selected_skills,
       (SELECT count(*) FROM ${preselected_trend}) AS trend_rows,
       (
           SELECT max(salary_premium_abs) FROM ${skill_salary_premium} JOIN options USING (skill_slug)
           WHERE row_no = 1 AND seniority_level IN ('intern', 'junior')
       ) AS max_premium
FROM ${entry_level_ranking}
