-- The ranking that the dashboard opens with.
SELECT *, round(vacancy_share * 100, 2) AS share_pct
FROM ${top_skills_by_role}
WHERE seniority_level IN ('intern', 'junior') AND skill_rank <= 15
