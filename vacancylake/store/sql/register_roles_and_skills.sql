WITH listed AS (
    SELECT entry_id, unnest(skill_list) AS item, generate_subscripts(skill_list, 1) AS position FROM staged_vacancies
),
given AS (
    SELECT 'rules' AS write_name, kind, code, display_name AS name, category, [rule_id] AS turn
    FROM taxonomy_rules WHERE kind IN ('role', 'skill')
    UNION ALL SELECT 'staged', 'role', role_code, role_name, role_group, [entry_id] FROM staged_vacancies
    UNION ALL SELECT 'staged', 'skill', item.skill_slug, item.skill_name, item.skill_category, [entry_id, position]
    FROM listed WHERE item IS NOT NULL
),
offers AS (SELECT * REPLACE (coalesce(code, '') AS code), given.code IS NULL AS lacks_code FROM given),
stored AS (
    SELECT 'role' AS kind, role_code AS code, role_name AS name, role_group AS category FROM job_roles
    UNION ALL SELECT 'skill', skill_slug, skill_name, skill_category FROM skills
),
judged AS (
    SELECT *, [
        CASE WHEN lacks_code OR name IS NULL OR kind = 'role' AND category IS NULL THEN 'not_null' END,
        CASE WHEN kind = 'role' AND NOT regexp_full_match(code, '[a-z0-9_]+') THEN 'role_code' END,
        CASE WHEN kind = 'role' AND category NOT IN ('data', 'analytics', 'product', 'ml') THEN 'role_group' END,
        CASE WHEN kind = 'role' AND code NOT IN (SELECT role_code FROM job_roles) AND (
            name IN (SELECT role_name FROM job_roles) OR EXISTS (
                FROM offers other
                WHERE other.write_name = offers.write_name AND other.kind = 'role'
                  AND other.name = offers.name AND other.code <> offers.code
            )
        ) THEN 'role_name' END,
        CASE WHEN kind = 'skill' AND code <> lower(code) THEN 'skill_slug' END,
        CASE WHEN kind = 'skill' AND trim(category, ' ') = '' THEN 'skill_category' END
    ] AS broken
    FROM offers
),
codes AS (
    SELECT *, bool_and(broken_rules = '') OVER (PARTITION BY write_name) AS committed
    FROM (
        SELECT write_name, kind, code, arg_min([name, category], turn) AS first_offer,
               coalesce(array_to_string(list_sort(list_distinct(flatten(list(broken)))), ','), '') AS broken_rules
        FROM judged GROUP BY ALL
    )
)
SELECT write_name, kind, code, broken_rules, committed,
       CASE WHEN stored.code IS NULL AND committed THEN first_offer[1] ELSE name END AS stored_name,
       CASE WHEN stored.code IS NULL AND committed THEN first_offer[2] ELSE category END AS stored_category
FROM codes LEFT JOIN stored USING (kind, code)
