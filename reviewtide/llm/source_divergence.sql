WITH texts AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS MATERIALIZED (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM occurrences GROUP BY ALL HAVING count(DISTINCT row) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, lang_count, count(row) AS own_count
    FROM sources JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT lang, source, term, own_count,
           1 + 1000000000::HUGEINT * (own_count + 5) // sum(own_count + 5) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER own AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
), listed AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item, coalesce(sum(abs(a.p - b.p)), 0) AS value
    FROM sources one
    JOIN sources other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN shares a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares b ON b.lang = other.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE own_count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM listed
QUALIFY part = 'pair' OR rank <= 50
