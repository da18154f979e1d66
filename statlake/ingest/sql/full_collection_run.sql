WITH
-- include: replies
,
firsts AS (
    FROM replies WHERE has_data
    QUALIFY row_number() OVER (
        PARTITION BY league_name, endpoint_name,
                     list_sort(list_transform(json_keys(p), lambda name: [name, p ->> name]))
        ORDER BY fetched_at, response_id) = 1
),
loaded AS (
    SELECT 'master_' || league_name || '_' || replace(master, '_id', 's') AS name, row_count
    FROM datasets JOIN endpoints USING (endpoint_name)
    WHERE row_count > 0 AND master IN ('game_id', 'player_id', 'team_id')
    QUALIFY dataset_pos = min(dataset_pos) OVER (PARTITION BY response_id)
    UNION ALL SELECT league_name || '_' || endpoint_name || '_' || suffix, row_count
    FROM datasets JOIN endpoints USING (endpoint_name) SEMI JOIN firsts USING (response_id)
    WHERE row_count > 0 AND master IS NULL AND priority <> 'None'
)
SELECT lower(name) AS table_name, count(*) AS responses, sum(row_count)::BIGINT AS row_count
FROM loaded GROUP BY ALL
