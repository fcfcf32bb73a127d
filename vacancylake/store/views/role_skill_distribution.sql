WITH ${facts}
SELECT role_code, role_name, seniority_level, skill_slug, skill_name, vacancy_count,
       vacancy_share AS skill_penetration_in_role,
       double(round(
           vacancy_count::DECIMAL(22, 0) / sum(vacancy_count) OVER (PARTITION BY skill_slug, seniority_level), 4
       )) AS role_share_of_skill,
       double(round(required_count::DECIMAL(22, 0) / vacancy_count, 4)) AS required_share
FROM (${cohort_demand})
