WITH published (mart, role_code, seniority_level, vacancies) AS (
    SELECT 'top_skills_by_role', role_code, seniority_level, vacancy_count FROM ${top_skills_by_role}
    UNION ALL SELECT 'skills_trend_monthly', role_code, seniority_level, vacancy_count FROM ${skills_trend_monthly}
    UNION ALL SELECT 'role_skill_distribution', role_code, seniority_level, vacancy_count FROM ${role_skill_distribution}
    UNION ALL SELECT 'junior_roles_overview', role_code, seniority_level, total_vacancies FROM ${junior_roles_overview}
    UNION ALL SELECT 'skill_salary_premium', role_code, seniority_level, vacancies_with_skill FROM ${skill_salary_premium}
)
SELECT mart, role_code, count(*) AS row_count, count(DISTINCT seniority_level) AS level_count,
       sum(vacancies)::BIGINT AS vacancy_sum
FROM published GROUP BY ALL
