-- Salaries are counted into bands, and only the band that holds a middle rank is sorted. See `operators.quantiles`.
WITH ${facts},
histogram AS (
    SELECT /*+ MERGE(pay) */ role_id, seniority_level, cents, count(*) AS vacancies
    FROM postings LEFT JOIN pay USING (vacancy_id)
    WHERE seniority_level IN ('intern', 'junior')
    GROUP BY ALL
), banded AS (
    SELECT role_id, seniority_level, vacancies, zeroifnull(cents) AS amount, nvl2(cents, vacancies, 0) AS weight,
           shiftright(zeroifnull(cents), ${band_bits}) AS band
    FROM histogram
), bands AS (
    SELECT role_id, seniority_level, band, in_band,
           sum(in_band) OVER (PARTITION BY role_id, seniority_level ORDER BY band) - in_band AS below,
           sum(in_band) OVER cohort AS salary_vacancies,
           sum(vacancies) OVER cohort AS total_vacancies,
           sum(cents) OVER cohort AS total_cents
    FROM (
        SELECT role_id, seniority_level, band, sum(weight) AS in_band, sum(vacancies) AS vacancies,
               sum(amount::DECIMAL(12, 0) * weight) AS cents
        FROM banded
        GROUP BY ALL
    )
    WINDOW cohort AS (PARTITION BY role_id, seniority_level)
), ranked AS (
    SELECT *, below + sum(weight) OVER (PARTITION BY role_id, seniority_level, band ORDER BY amount) AS last_rank
    FROM banded JOIN bands USING (role_id, seniority_level, band)
    WHERE 2 * below <= salary_vacancies AND 2 * (below + in_band) >= salary_vacancies
), cohorts AS (
    SELECT role_id, seniority_level, total_vacancies, salary_vacancies, total_cents,
           min(amount) FILTER (WHERE 2 * last_rank >= salary_vacancies)
               + min(amount) FILTER (WHERE 2 * last_rank > salary_vacancies) AS half_cents
    FROM ranked
    GROUP BY ALL
)
SELECT role_code, role_name, seniority_level, total_vacancies, salary_vacancies,
       double(round(salary_vacancies::DECIMAL(22, 0) / total_vacancies, 4)) AS salary_coverage,
       half_cents / 200 AS median_salary_mid,
       double(round(try_divide(total_cents::DECIMAL(22, 0), salary_vacancies)) / 100) AS average_salary_mid
FROM cohorts
JOIN job_roles ON job_roles.id = role_id
