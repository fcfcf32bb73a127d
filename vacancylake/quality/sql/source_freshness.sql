SELECT source_name, count(*) AS vacancy_count, max(collected_at) AS last_collected_at,
       count(*) FILTER (is_active AND age_hours > 720) AS stale_active,
       count(*) FILTER (published_at IS NULL) AS undated,
       median(lag_hours) AS median_lag_hours, max(lag_hours) AS max_lag_hours
FROM (
    SELECT *, (epoch_us(collected_at) - epoch_us(published_at)) / 3.6e9 AS lag_hours,
           (max(epoch_us(collected_at)) OVER () - epoch_us(collected_at)) / 3.6e9 AS age_hours
    FROM vacancies
)
GROUP BY ALL
