SELECT DISTINCT * FROM (
    SELECT entry_id, unnest([
        CASE WHEN source_name || source_vacancy_id || role_code || role_name || role_group || title || company_name
                  || country || seniority_level || employment_type || work_format IS NULL
               OR collected_at IS NULL THEN 'not_null' END,
        CASE WHEN source_name NOT IN ('hh_ru', 'habr_career', 'superjob', 'manual') THEN 'source_name' END,
        CASE WHEN NOT regexp_full_match(role_code, '[a-z0-9_]+') THEN 'role_code' END,
        CASE WHEN role_group NOT IN ('data', 'analytics', 'product', 'ml') THEN 'role_group' END,
        CASE WHEN seniority_level NOT IN ('intern', 'junior', 'middle', 'senior', 'lead', 'unknown')
             THEN 'seniority_level' END,
        CASE WHEN employment_type NOT IN ('full_time', 'part_time', 'internship', 'contract', 'project', 'unknown')
             THEN 'employment_type' END,
        CASE WHEN work_format NOT IN ('office', 'remote', 'hybrid', 'unknown') THEN 'work_format' END,
        CASE WHEN replace(country, ' ', '') = '' THEN 'country' END,
        CASE WHEN published_at > collected_at THEN 'published_at' END,
        CASE WHEN vacancy_url NOT LIKE 'http://%' AND vacancy_url NOT LIKE 'https://%' THEN 'vacancy_url' END
    ]) AS rule_name
    FROM staged_vacancies
)
WHERE rule_name IS NOT NULL
