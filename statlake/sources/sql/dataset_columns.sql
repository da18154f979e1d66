-- Per non-empty dataset and plain column: its cells by JSON kind. Needs the replies.
dataset_columns AS (
    SELECT response_id, fetched_at, endpoint_name, dataset_pos, column_name,
           count(*) AS cell_count, count(cell) AS filled,
           count(*) FILTER (regexp_full_match(cell, '-?\d+')) AS wholes,
           count(*) FILTER (regexp_matches(cell, '^-?\d')) AS numbers,
           count(*) FILTER (cell IN ('true', 'false')) AS booleans
    FROM (
        SELECT *, nullif(json_cells[list_position(names, column_name)], 'null') AS cell
        FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM dataset_rows)
    )
    GROUP BY ALL
)
