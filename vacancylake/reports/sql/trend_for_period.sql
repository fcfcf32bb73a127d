SELECT * EXCLUDE (vacancy_share), round(vacancy_share * 100, 2) AS share_pct
FROM ${skills_trend_monthly}
WHERE month_start = DATE '2026-03-01'
