WITH ${facts}
SELECT role_code, role_name, seniority_level, skill_slug, skill_name, vacancy_count, vacancy_share,
       bigint(row_number() OVER (
           PARTITION BY role_code, seniority_level ORDER BY vacancy_count DESC, skill_name, skill_slug
       )) AS skill_rank
FROM (${cohort_demand})
