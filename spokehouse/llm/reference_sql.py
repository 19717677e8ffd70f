"""DuckDB SQL reference implementations used to test the contamination and substring dedup queries."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS row, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE kind = 'item' AND words != []
), windows AS (
    SELECT kind, id, row, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: {first: i, passage: array_to_string(words[i:i + width - 1], ' ')}
    ), recursive := true)
    FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 13)
), hits AS (
    SELECT d.row, i.id::varchar AS item, unnest(range(d.first, d.first + d.width)) AS word
    FROM windows d JOIN windows i USING (passage)
    WHERE d.kind = 'document' AND i.kind = 'item'
), found AS (
    SELECT row, count(DISTINCT word) AS words_hit, list_sort(list_distinct(list(item))) AS items
    FROM hits GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (row) WHERE kind = 'document'
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, row, unnest(list_transform(
        range(1, len(words) - 48),
        lambda i: {first: i, passage: array_to_string(words[i:i + 49], ' ')}
    ), recursive := true)
    FROM split
), repeated AS (
    SELECT row, first FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT row, unnest(range(first, first + 50)) AS place FROM repeated
), kept AS (
    SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (row, place) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row)
"""
