WITH ${facts}
SELECT month_start, role_code, role_name, seniority_level, skill_slug, skill_name, vacancy_count,
       double(round(vacancy_count::DECIMAL(22, 0) / group_size, 4)) AS vacancy_share
FROM (
    SELECT /*+ MERGE(links) */ month_start, role_id, seniority_level, skill_id, count(*) AS vacancy_count
    FROM postings JOIN links USING (vacancy_id)
    GROUP BY ALL
)
JOIN (SELECT month_start, role_id, seniority_level, count(*) AS group_size FROM postings GROUP BY ALL)
    USING (month_start, role_id, seniority_level)
JOIN job_roles ON job_roles.id = role_id
JOIN skills ON skills.id = skill_id
