WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT
        page_id,
        strlen(payload) AS payload_bytes,
        unhex(sha1(payload))::BIT::VARCHAR AS bits,
        row_number() OVER copies AS copy_no,
        first_value(page_id) OVER copies AS first_page
    FROM payloads
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST, url NULLS FIRST)
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * n + 1, 5))::INT + 1]
            FOR n IN range(32)
        ],
        ''
    ) AS payload_digest,
    if(copy_no = 1, 'response', 'revisit') AS record_type,
    if(copy_no = 1, NULL, first_page) AS refers_to
FROM ranked
