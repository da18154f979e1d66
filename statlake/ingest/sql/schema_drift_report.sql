WITH
-- include: replies
,
-- include: dataset_columns
,
typed AS (
    SELECT response_id, dataset_pos, column_name, true AS is_there,
           CASE filled WHEN 0 THEN NULL WHEN wholes THEN 'bigint' WHEN numbers THEN 'double'
                       WHEN booleans THEN 'boolean' ELSE 'string' END AS column_type
    FROM dataset_columns
),
compared AS (
    SELECT response_id, endpoint_name, dataset_pos, fetched_at,
           first_value(response_id) OVER in_time AS baseline_id,
           list_distinct(names || first_value(names) OVER in_time) AS either
    FROM datasets WHERE row_count > 0
    WINDOW in_time AS (PARTITION BY endpoint_name, dataset_pos ORDER BY fetched_at, response_id)
)
SELECT endpoint_name, c.dataset_pos, c.column_name,
       CASE WHEN b.is_there IS NULL THEN 'added' WHEN t.is_there IS NULL THEN 'omitted'
            WHEN t.column_type <> b.column_type THEN 'retyped' END AS drift,
       b.column_type AS baseline_type, count(*) AS datasets, min(fetched_at) AS first_seen_at
FROM (SELECT *, unnest(either) AS column_name FROM compared) c
LEFT JOIN typed t USING (response_id, dataset_pos, column_name)
LEFT JOIN typed b
    ON b.response_id = baseline_id AND b.dataset_pos = c.dataset_pos
        AND b.column_name = c.column_name
WHERE drift IS NOT NULL GROUP BY ALL
