SELECT source_name, source_vacancy_id, title, company_name, coalesce(city, '') AS city,
       coalesce(description_text, '') AS description_text, listed_skills AS skills, published_at, salary_from, salary_to
FROM ${export_vacancy_records}
