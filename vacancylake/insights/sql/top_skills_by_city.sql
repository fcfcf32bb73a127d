WITH places AS (
    SELECT country, city, count(*) AS size, sum(count(*)) OVER () AS market_size
    FROM ${open_vacancies} WHERE city IS NOT NULL GROUP BY country, city
),
counts AS (
    SELECT country, city, skill_slug, skill_name, count(*) AS vacancy_count,
           sum(count(*)) OVER (PARTITION BY skill_slug) AS market_count
    FROM ${open_mentions} WHERE city IS NOT NULL GROUP BY country, city, skill_slug, skill_name
)
SELECT country, city, skill_slug, skill_name, vacancy_count,
       (20000 * vacancy_count + size) // (2 * size) / 1e4 AS vacancy_share,
       (20000 * market_count + market_size) // (2 * market_size) / 1e4 AS market_share,
       row_number() OVER (PARTITION BY country, city ORDER BY vacancy_count DESC, skill_name, skill_slug) AS skill_rank
FROM counts NATURAL JOIN places
QUALIFY skill_rank <= 10
