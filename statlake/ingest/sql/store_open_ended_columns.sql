WITH
-- include: replies
,
placed AS (
    SELECT endpoint_name, dataset_pos, names[place] AS column_name, cells[place] AS text,
           len(list_filter(names[:place], lambda n: n = names[place]))::INT AS occurrence,
           json_cells[place] AS cell
    FROM (SELECT *, unnest(range(1, len(names) + 1)) AS place FROM dataset_rows)
),
kinds AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
                   THEN 'whole'
                   WHEN regexp_matches(cell, '^-?\d') THEN 'fraction'
                   WHEN cell IN ('true', 'false') THEN cell
                   WHEN cell LIKE '"%' THEN 'text' ELSE 'other' END AS kind
    FROM placed
)
SELECT endpoint_name, dataset_pos, column_name, occurrence,
       count(*) FILTER (kind = 'whole') AS whole_cells,
       min(if(kind = 'whole', cell, NULL)::BIGINT) AS min_whole,
       max(if(kind = 'whole', cell, NULL)::BIGINT) AS max_whole,
       count(*) FILTER (kind = 'fraction') AS fraction_cells,
       max(if(kind = 'fraction', cell, NULL)::DOUBLE) AS max_fraction,
       count(*) FILTER (kind = 'true') AS true_cells,
       count(*) FILTER (kind = 'false') AS false_cells,
       count(*) FILTER (kind = 'text') AS text_cells,
       max(text) FILTER (kind = 'text') AS max_text,
       count(*) FILTER (kind = 'other') AS other_cells
FROM kinds GROUP BY ALL
