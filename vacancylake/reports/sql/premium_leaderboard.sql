SELECT row_number() OVER (
           ORDER BY salary_premium_abs DESC, role_code, seniority_level, skill_name, skill_slug
       ) AS row_no,
       role_code, role_name, seniority_level, skill_slug, skill_name,
       vacancies_with_skill, salary_premium_abs, salary_premium_pct
FROM ${skill_salary_premium}
WHERE seniority_level IN ('intern', 'junior')
QUALIFY row_no <= 12
