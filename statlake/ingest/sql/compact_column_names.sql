WITH
-- include: replies
,
styled AS (
    SELECT *, unnest(['plain', 'reserved']) AS style,
           unnest([name, CASE WHEN name = 'to' THEN 'turnovers'
                              WHEN name IN ('from', 'order', 'group', 'select', 'where', 'having',
                                            'union', 'user') THEN name || '_field'
                              ELSE name END]) AS column_name
    FROM (SELECT response_id, dataset_pos, endpoint_name, unnest(headers) AS header,
                 unnest(names) AS name FROM datasets)
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY response_id, dataset_pos, style, column_name) AS places
    FROM styled
)
SELECT style, endpoint_name, column_name, list_sort(list(DISTINCT header)) AS spellings,
       count(DISTINCT (response_id, dataset_pos)) AS datasets,
       count(DISTINCT (response_id, dataset_pos)) FILTER (places > 1) AS clashing_datasets
FROM counted GROUP BY ALL
