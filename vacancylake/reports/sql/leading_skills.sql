SELECT row_no, CASE WHEN row_no <= 6 THEN row_no END AS tile_no,
       seniority_level, skill_slug, skill_name, vacancy_count, share_pct
FROM (
    SELECT *, row_number() OVER (ORDER BY seniority_level, skill_rank) AS row_no
    FROM ${entry_level_ranking} WHERE role_code = 'data_analyst'
)
WHERE row_no <= 12
