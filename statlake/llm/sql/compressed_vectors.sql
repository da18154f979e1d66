WITH RECURSIVE
kept AS (
    SELECT vec_id, label,
           list_transform(embedding, lambda x: try_cast(floor(256 * x::DOUBLE) AS BIGINT)) AS ints,
           len(embedding) // 16 AS width
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
parts AS (
    SELECT vec_id, part, ints[part * width + 1:(part + 1) * width] AS point
    FROM kept, range(16) AS positions(part)
),
books(round, part, entry_no, centre) AS (
    SELECT 0, part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry_no, point
    FROM parts QUALIFY entry_no < 64
    UNION ALL
    SELECT round + 1, part, entry_no,
           if(members IS NULL, centre, list_transform(centre, lambda _, i: floor(
               list_sum(list_transform(members, lambda m: m[i])) / len(members))::BIGINT))
    FROM (
        SELECT round, part, entry_no, centre, list(point) FILTER (place = 1) AS members
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY vec_id, part
                ORDER BY list_sum(list_transform(point, lambda x, i: (x - centre[i]) ** 2)), entry_no
            ) AS place
            FROM books JOIN parts USING (part) WHERE round < 2
        )
        GROUP BY ALL
    )
),
assigned AS (
    SELECT vec_id, part, entry_no,
           list_sum(list_transform(point, lambda x, i: (x - centre[i]) ** 2))::BIGINT AS distance
    FROM books JOIN parts USING (part) WHERE round = 2
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry_no) = 1
),
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry_no), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error
    FROM assigned GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry_no))
        FROM books WHERE round = 2) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
