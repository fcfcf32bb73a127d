SELECT row_number() OVER (
           ORDER BY month_start, role_code, seniority_level, vacancy_count DESC, skill_name, skill_slug
       ) AS row_no, *
FROM ${skills_trend_monthly}
WHERE skill_slug IN ('python', 'sql', 'a_b_testing') AND seniority_level IN ('intern', 'junior')
