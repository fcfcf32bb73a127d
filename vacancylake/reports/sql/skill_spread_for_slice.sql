SELECT row_number() OVER (
           ORDER BY skill_name, role_share_of_skill DESC, role_code, seniority_level, skill_slug
       ) AS row_no, *
FROM ${role_skill_distribution}
WHERE role_code = 'product_analyst'
