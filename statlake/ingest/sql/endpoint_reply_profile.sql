WITH
-- include: replies
SELECT endpoint_name, dataset_pos, count(*) AS datasets,
       count(*) FILTER (row_count = 0) AS empty_datasets, sum(row_count)::BIGINT AS row_count,
       min(len(headers))::INT AS min_columns, max(len(headers))::INT AS max_columns,
       list_filter(last(headers ORDER BY fetched_at, response_id), lambda h: regexp_matches(
           lower(h), 'pts|points|reb|ast|assists|fg|ft|player|team|min')) AS stat_columns
FROM datasets GROUP BY endpoint_name, dataset_pos
