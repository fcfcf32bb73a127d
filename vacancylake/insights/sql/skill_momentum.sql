WITH grid AS (
    SELECT role_code, skill_slug, month_start, size, coalesce(n, 0) AS n,
           (20000 * coalesce(n, 0) + size) // (2 * size) AS basis_points
    FROM (SELECT role_code, month_start, count(*) AS size FROM ${open_vacancies} GROUP BY ALL)
    NATURAL JOIN (SELECT DISTINCT role_code, skill_slug FROM ${open_mentions})
    NATURAL LEFT JOIN (SELECT role_code, skill_slug, month_start, count(*) AS n FROM ${open_mentions} GROUP BY ALL)
)
SELECT role_code, skill_slug, this.month_start, this.n AS vacancy_count, this.basis_points / 1e4 AS vacancy_share,
       (20000 * sum(past.n) + sum(past.size)) // (2 * sum(past.size)) / 1e4 AS rolling_share,
       max(this.basis_points - past.basis_points)
           FILTER (date_diff('month', past.month_start, this.month_start) = 1) / 1e4 AS share_change
FROM grid this JOIN grid past USING (role_code, skill_slug)
WHERE date_diff('month', past.month_start, this.month_start) BETWEEN 0 AND 2
GROUP BY ALL
