-- The active vacancies with their role, month and comparable salary in cents (null if none).
SELECT v.*, r.role_code, r.role_name,
       date_trunc('month', timezone('UTC', coalesce(v.published_at, v.collected_at)))::DATE AS month_start,
       (100 * coalesce(round((s.salary_from + s.salary_to) * 0.5, 2), s.salary_from, s.salary_to))::BIGINT AS cents
FROM vacancies v
JOIN job_roles r ON r.id = v.role_id
LEFT JOIN salary_info s ON s.vacancy_id = v.id AND s.currency_code = 'RUB' AND s.salary_period = 'month'
WHERE v.is_active
