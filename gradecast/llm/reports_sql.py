"""DuckDB reference queries for testing the corpus reports that can be expressed in SQL."""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, md5(text) AS version, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE side = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT side, id, version,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM worded, widths WHERE side = 'document' OR width = least(len(words), 5)
), item_shingles AS (
    SELECT *, count(*) OVER (PARTITION BY id, version) AS n_shingles FROM shingles WHERE side = 'item'
)
SELECT held.id AS doc_id, item.id AS item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM shingles AS held JOIN item_shingles AS item USING (shingle)
WHERE held.side = 'document'
GROUP BY held.id, held.version, item.id, item.version, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
"""
