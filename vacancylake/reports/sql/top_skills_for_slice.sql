SELECT row_number() OVER (ORDER BY role_code, seniority_level, skill_rank) AS row_no, *
FROM ${top_skills_by_role}
WHERE role_code = 'data_scientist' AND seniority_level IN ('intern', 'junior') AND skill_rank <= 10
