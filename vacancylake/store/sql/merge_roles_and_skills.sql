WITH moves AS (
    SELECT old.id, new.skill_slug
    FROM (
        VALUES ('golang', 'go'), ('olap', 'bi'), ('boosting', 'machine_learning'), ('deep_learning', 'machine_learning')
    ) folds (old_slug, new_slug)
    JOIN skills old ON old.skill_slug = old_slug
    JOIN skills new ON new.skill_slug = new_slug
), links AS (
    SELECT vacancy_id, coalesce(moves.skill_slug, skills.skill_slug) AS slug, is_required, match_source,
           row_number() OVER (PARTITION BY vacancy_id, slug ORDER BY is_required DESC, skill_id) = 1 AS stays
    FROM vacancy_skills JOIN skills ON skills.id = skill_id LEFT JOIN moves ON moves.id = skill_id
)
SELECT v.id AS vacancy_id,
       CASE WHEN r.role_code = 'bi_developer' AND 'data_analyst' IN (SELECT role_code FROM job_roles)
            THEN 'data_analyst' ELSE r.role_code END AS role_code,
       (
           SELECT coalesce(list(struct_pack(skill_slug := slug, is_required, match_source) ORDER BY slug), [])
           FROM links WHERE links.vacancy_id = v.id AND stays
       ) AS skill_list,
       (SELECT count(*) FROM links WHERE links.vacancy_id = v.id AND NOT stays) AS dropped_links
FROM vacancies v JOIN job_roles r ON r.id = v.role_id
