-- One row per active vacancy and linked skill.
SELECT v.*, s.skill_slug, s.skill_name, l.is_required
FROM ${open_vacancies} v
JOIN vacancy_skills l ON l.vacancy_id = v.id
JOIN skills s ON s.id = l.skill_id
