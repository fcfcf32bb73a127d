-- Each document's number of five-word shingles, and the smallest id that links of Jaccard 0.8 or more lead to.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT document, concat_ws(
        ' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own, lead(word, 4) OVER own
    ) AS shingle
    FROM (SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts)
    WINDOW own AS (PARTITION BY document ORDER BY position)
    QUALIFY position = 1 OR lead(word, 4) OVER own IS NOT NULL
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY document) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.document, b.document AS partner
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.document, b.document, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT document, doc_id AS reached_id FROM texts
    UNION
    SELECT partner, reached_id FROM reached JOIN links USING (document)
)
SELECT doc_id, (SELECT count(*) FROM members WHERE members.document = texts.document) AS n_shingles, component_id
FROM texts JOIN (SELECT document, min(reached_id) AS component_id FROM reached GROUP BY document) USING (document)
