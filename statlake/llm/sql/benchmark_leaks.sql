WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), words AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM words WHERE doc_id IS NULL AND len(words) > 1
), shingles AS (
    SELECT DISTINCT
        doc_id,
        item_id,
        unnest([
            array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)
        ]) AS shingle
    FROM words JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 5)
), items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS item_shingles
    FROM shingles
    WHERE item_id IS NOT NULL
)
SELECT
    doc_id,
    items.item_id,
    count(*) AS shared_shingles,
    item_shingles,
    count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, items.item_id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
