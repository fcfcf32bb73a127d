SELECT v.id AS vacancy_id, month_start, v.source_name, v.source_vacancy_id, v.title, v.company_name, v.seniority_level,
       v.vacancy_url, l.skill_id IS NOT NULL AS has_skill, is_required, match_source,
       (cents * 0.01)::DECIMAL(12, 2) AS salary_mid, source_payload
FROM ${open_vacancies} o
JOIN vacancies v ON v.id = o.id
LEFT JOIN vacancy_skills l ON l.vacancy_id = v.id AND l.skill_id = (SELECT id FROM skills WHERE skill_slug = 'sql')
LEFT JOIN raw_source_metadata m ON m.vacancy_id = v.id
WHERE role_code = 'data_analyst' AND month_start BETWEEN '2026-01-01' AND '2026-03-01'
