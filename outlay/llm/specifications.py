"""DuckDB reference implementations of the queries expressible in SQL. Intended for small tables with unique ids."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS word
    FROM runs JOIN windows USING (run, width)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlapping AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM overlapping JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM texts UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH texts AS (SELECT doc_id, source, string_split(nullif(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM texts),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines),
judged AS (SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS goes FROM trimmed)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '') AS text,
       count(line) AS n_lines, count(*) FILTER (goes) AS n_removed
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
