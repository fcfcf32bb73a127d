-- The histogram of pay without a skill is the cohort's minus the skill's. That is worked out for whole bands first,
-- and for single salaries only in the bands that hold a middle rank. Medians are in half cents, and so whole.
WITH ${facts},
priced AS (
    SELECT /*+ MERGE(pay) */ vacancy_id, role_id, seniority_level, zeroifnull(cents) AS cents
    FROM postings JOIN pay USING (vacancy_id)
), cohorts AS (
    SELECT role_id, seniority_level, shiftright(cents, ${band_bits}) AS band, cents, count(*) AS paid
    FROM priced
    GROUP BY ALL
), holders AS (
    SELECT /*+ MERGE(links) */ role_id, seniority_level, skill_id, shiftright(cents, ${band_bits}) AS band, cents,
           count(*) AS held
    FROM priced JOIN links USING (vacancy_id)
    WHERE skill_id IS NOT NULL
    GROUP BY ALL
), holder_bands AS (
    SELECT role_id, seniority_level, skill_id, band, sum(held) AS held FROM holders GROUP BY ALL
), side_bands AS (
    SELECT role_id, seniority_level, skill_id, has_skill, band,
           if(has_skill, zeroifnull(held), paid - zeroifnull(held)) AS weight
    FROM (SELECT role_id, seniority_level, skill_id FROM holder_bands GROUP BY ALL HAVING sum(held) > 0)
    JOIN (SELECT role_id, seniority_level, band, sum(paid) AS paid FROM cohorts GROUP BY ALL)
        USING (role_id, seniority_level)
    LEFT JOIN holder_bands USING (role_id, seniority_level, skill_id, band)
    LATERAL VIEW explode(array(true, false)) AS has_skill
), middle_bands AS (
    SELECT * EXCEPT (weight)
    FROM (
        SELECT *, sum(weight) OVER (PARTITION BY role_id, seniority_level, skill_id, has_skill) AS size,
               sum(weight) OVER (PARTITION BY role_id, seniority_level, skill_id, has_skill ORDER BY band) - weight
                   AS below
        FROM side_bands
        WHERE weight > 0
    )
    WHERE 2 * below <= size AND 2 * (below + weight) >= size
), ranked AS (
    SELECT role_id, seniority_level, skill_id, has_skill, size, cents,
           below + sum(if(has_skill, zeroifnull(held), paid - zeroifnull(held))) OVER (
               PARTITION BY role_id, seniority_level, skill_id, has_skill, band ORDER BY cents
           ) AS last_rank
    FROM middle_bands
    JOIN cohorts USING (role_id, seniority_level, band)
    LEFT JOIN holders USING (role_id, seniority_level, skill_id, band, cents)
), medians AS (
    SELECT role_id, seniority_level, skill_id, has_skill, size,
           min(cents) FILTER (WHERE 2 * last_rank >= size)
               + min(cents) FILTER (WHERE 2 * last_rank > size) AS half_cents
    FROM ranked
    GROUP BY ALL
), sides AS (
    SELECT role_id, seniority_level, skill_id,
           max(size) FILTER (WHERE has_skill) AS vacancies_with_skill,
           max(size) FILTER (WHERE NOT has_skill) AS vacancies_without_skill,
           max(half_cents) FILTER (WHERE has_skill) AS own,
           max(half_cents) FILTER (WHERE NOT has_skill) AS base
    FROM medians
    GROUP BY ALL
)
SELECT role_code, role_name, seniority_level, skill_slug, skill_name, vacancies_with_skill, vacancies_without_skill,
       own / 200 AS median_salary_with_skill, base / 200 AS median_salary_without_skill,
       double(round((own - base)::DECIMAL(22, 0) / 200, 2)) AS salary_premium_abs,
       double(round(try_divide((own - base)::DECIMAL(22, 0), base), 4)) AS salary_premium_pct
FROM sides
JOIN job_roles ON job_roles.id = role_id
JOIN skills ON skills.id = skill_id
WHERE vacancies_without_skill > 0
