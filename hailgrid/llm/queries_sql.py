"""DuckDB reference queries for results that can be expressed exactly in SQL."""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH numbered AS (
    SELECT row_number() OVER () AS document, doc_id, source, string_split(text, chr(10)) AS lines
    FROM documents
),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (
        SELECT document, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
        FROM numbered
    )
),
judged AS (
    SELECT *, trimmed != '' AND count(DISTINCT [source]) OVER (PARTITION BY trimmed) >= 10 AS shared
    FROM lines
),
cleaned AS (
    SELECT document,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT shared), '') AS text,
           count(*) FILTER (shared) AS n_lines_removed
    FROM judged
    GROUP BY document
)
SELECT doc_id, text, coalesce(n_lines_removed, 0)::INT AS n_lines_removed
FROM numbered LEFT JOIN cleaned USING (document)
"""
