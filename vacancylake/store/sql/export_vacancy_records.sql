SELECT source_name, source_vacancy_id, title, company_name, city, country, description_text, vacancy_url,
       published_at, salary_from, salary_to, currency_code, salary_period,
       (
           SELECT coalesce(string_agg(skill_name, ';' ORDER BY skill_slug), '')
           FROM vacancy_skills l JOIN skills s ON s.id = l.skill_id
           WHERE l.vacancy_id = v.id AND l.is_required
       ) AS listed_skills
FROM vacancies v LEFT JOIN salary_info ON vacancy_id = v.id
