-- For each source of a language: its divergence from every other one, and the 200 terms that most set it apart.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
), occurrences AS (
    SELECT document, lang, source, unnest(regexp_extract_all(lowered, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT lang, source, term, coalesce(seen, 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM texts)
    JOIN (SELECT lang, term FROM occurrences GROUP BY ALL HAVING count(DISTINCT document) >= 3) USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS seen FROM occurrences GROUP BY ALL) USING (lang, source, term)
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 1)
               // (sum(n) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang, source)) AS q
    FROM counts
), findings AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item, coalesce(gap, 0)::BIGINT AS value
    FROM (SELECT DISTINCT lang, source FROM texts) own
    JOIN (SELECT DISTINCT lang, source FROM texts) other ON other.lang = own.lang AND other.source <> own.source
    LEFT JOIN (
        SELECT lang, a.source, b.source AS other_source, sum((a.p - b.p) * (a.p - b.p) // b.p) AS gap
        FROM shares a JOIN shares b USING (lang, term)
        GROUP BY ALL
    ) gaps ON (gaps.lang, gaps.source, other_source) = (own.lang, own.source, other.source)
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 200
