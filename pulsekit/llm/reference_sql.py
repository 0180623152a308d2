"""DuckDB statements that state what corpus queries return."""

SOURCE_AUDIT = r"""
WITH docs AS (
    SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT n, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT n) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counted AS (
    SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
), filled AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN counted USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS p
    FROM filled
), usual AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 5) // (sum(sum(n)) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang)) AS q
    FROM filled GROUP BY lang, term
), pairs AS (
    SELECT s.lang, s.source, 'pair' AS part, o.source AS item, coalesce(sum(abs(a.p - b.p)), 0) AS value
    FROM sources s JOIN sources o ON s.lang = o.lang AND s.source <> o.source
    LEFT JOIN shares a ON a.lang = s.lang AND a.source = s.source
    LEFT JOIN shares b ON b.lang = o.lang AND b.source = o.source AND b.term = a.term
    GROUP BY ALL
), found AS (
    SELECT * FROM pairs
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares JOIN usual USING (lang, term) WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""
