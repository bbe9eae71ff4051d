"""DuckDB reference queries for testing jobs expressible in plain SQL. Assumes unique ids."""

BENCHMARK_CONTAMINATION = r"""
WITH split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark)
), placed AS (
    SELECT id, is_item, words, unnest(generate_series(1, len(words))) AS start FROM split
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, words[start : start + size - 1] AS passage
    FROM placed WHERE is_item AND len(passage) = size
), document_windows AS (
    SELECT id, start, words[start : start + size - 1] AS passage
    FROM placed JOIN (SELECT DISTINCT size FROM item_windows) ON start + size - 1 <= len(words)
    WHERE NOT is_item
), hit_words AS (
    SELECT id, item_id, unnest(range(start, start + size)) AS place
    FROM document_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS item_ids
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
        unnest([md5(array_to_string(words[n + 1 : n + 50], ' ')) FOR n IN range(len(words) - 49)])
            AS passage
    FROM split
), compared AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_later
    FROM placed
), marked AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM compared
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
