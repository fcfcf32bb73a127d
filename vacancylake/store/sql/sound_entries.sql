-- The staged entries that break no constraint, each once.
SELECT DISTINCT * FROM staged_vacancies
WHERE entry_id NOT IN (SELECT entry_id FROM ${audit_vacancy_constraints})
  AND entry_id NOT IN (SELECT entry_id FROM ${audit_detail_constraints})
