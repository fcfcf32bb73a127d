SELECT DISTINCT * FROM (
    SELECT entry_id, unnest([
        CASE WHEN salary.currency_code || salary.gross_type || salary.salary_period IS NULL THEN 'salary_not_null' END,
        CASE WHEN coalesce(salary.salary_from, salary.salary_to) IS NULL THEN 'salary_empty' END,
        CASE WHEN least(salary.salary_from, salary.salary_to) < 0 THEN 'salary_negative' END,
        CASE WHEN salary.salary_from > salary.salary_to THEN 'salary_reversed' END,
        CASE WHEN salary.currency_code NOT IN ('RUB', 'USD', 'EUR') THEN 'currency_code' END,
        CASE WHEN salary.gross_type NOT IN ('gross', 'net', 'unknown') THEN 'gross_type' END,
        CASE WHEN salary.salary_period NOT IN ('month', 'year', 'project', 'unknown') THEN 'salary_period' END
    ]) AS rule_name
    FROM staged_vacancies WHERE salary IS NOT NULL
    UNION ALL
    SELECT entry_id, unnest([
        CASE WHEN item.skill_slug || item.skill_name || item.match_source IS NULL OR item.is_required IS NULL
             THEN 'skill_not_null' END,
        CASE WHEN item.skill_slug <> lower(item.skill_slug) THEN 'skill_slug' END,
        CASE WHEN replace(item.skill_category, ' ', '') = '' THEN 'skill_category' END,
        CASE WHEN item.match_source NOT IN ('title', 'description', 'manual', 'llm', 'regex') THEN 'match_source' END
    ])
    FROM (SELECT entry_id, unnest(skill_list) AS item FROM staged_vacancies)
    UNION ALL
    SELECT entry_id, unnest([
        CASE WHEN lineage.source_payload || lineage.parser_version IS NULL THEN 'lineage_not_null' END,
        CASE WHEN lineage.http_status NOT BETWEEN 100 AND 599 THEN 'http_status' END
    ])
    FROM staged_vacancies WHERE lineage IS NOT NULL
)
WHERE rule_name IS NOT NULL
