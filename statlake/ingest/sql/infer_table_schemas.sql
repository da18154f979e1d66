WITH
-- include: replies
,
-- include: dataset_columns
SELECT endpoint_name, dataset_pos, column_name,
       CASE sum(filled) WHEN 0 THEN 'string' WHEN sum(wholes) THEN 'bigint'
                        WHEN sum(numbers) THEN 'double' WHEN sum(booleans) THEN 'boolean'
                        ELSE 'string' END AS column_type,
       sum(filled)::BIGINT AS filled_cells, sum(cell_count - filled)::BIGINT AS null_cells
FROM dataset_columns GROUP BY ALL
