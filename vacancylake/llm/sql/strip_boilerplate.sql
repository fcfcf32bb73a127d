-- Each document without the lines that repeat on more than 0.5% of its source's pages. Copies are one page.
WITH pages AS MATERIALIZED (
    SELECT *, count(DISTINCT contents) OVER (PARTITION BY source) AS site_pages
    FROM (
        SELECT row_number() OVER () AS page, doc_id, source, string_split(text, chr(10)) AS given,
               [trim(line, E' \t\r\f' || chr(11)) FOR line IN given] AS trimmed,
               coalesce(list_sort(list_distinct([line FOR line IN trimmed IF line <> ''])), []) AS contents
        FROM documents
    )
), lines AS (
    SELECT page, source, site_pages, edition, unnest(given) AS line, unnest(trimmed) AS content,
           generate_subscripts(given, 1) AS position
    FROM (SELECT *, min(page) OVER (PARTITION BY source, contents) AS edition FROM pages)
), judged AS (
    SELECT *, content <> '' AND holders > 1 AND holders / site_pages > 0.005 AS is_boilerplate
    FROM (SELECT *, count(DISTINCT edition) OVER (PARTITION BY source, content) AS holders FROM lines)
), rewritten AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_boilerplate), '') AS text,
           count(*) FILTER (is_boilerplate) AS lines_dropped
    FROM judged
    GROUP BY page
)
SELECT doc_id, source, text, coalesce(lines_dropped, 0) AS lines_dropped
FROM pages LEFT JOIN rewritten USING (page)
