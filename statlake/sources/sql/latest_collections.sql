-- The distinct rows of each identified game's latest collection.
latest_rows AS (
    SELECT DISTINCT * FROM game_stats WHERE game_id IS NOT NULL
    QUALIFY data_collected_date IS NOT DISTINCT FROM
        max(data_collected_date) OVER (PARTITION BY league_name, endpoint_name, dataset, game_id)
)
