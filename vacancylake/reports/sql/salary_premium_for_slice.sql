SELECT row_number() OVER (
           ORDER BY role_code, seniority_level, salary_premium_abs DESC, skill_name, skill_slug
       ) AS row_no, *
FROM ${skill_salary_premium}
WHERE role_code = 'data_analyst' AND seniority_level IN ('junior', 'middle')
