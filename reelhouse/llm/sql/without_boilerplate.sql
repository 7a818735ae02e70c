WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
),
trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS removed
    FROM trimmed
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS text,
        count(*) AS n_lines,
        count(*) FILTER (removed) AS n_removed
    FROM judged
    GROUP BY doc_id
)
SELECT
    doc_id,
    source,
    cleaned.text,
    coalesce(n_lines, 0)::INT AS n_lines,
    coalesce(n_removed, 0)::INT AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
