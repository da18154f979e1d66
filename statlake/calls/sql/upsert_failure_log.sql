WITH
-- include: replies
,
last_tries AS (
    FROM replies
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) = 1
),
batch AS (
    SELECT lower(league_name || '_' || endpoint_name) AS endpoint_prefix,
           CASE WHEN p_player || p_season IS NOT NULL THEN 'player_season_combinations'
                WHEN p_game IS NOT NULL THEN 'game_id' WHEN p_player IS NOT NULL THEN 'player_id'
                WHEN p_team IS NOT NULL THEN 'team_id' END AS id_column,
           coalesce(p_player || '_' || p_season, p_game, p_player, p_team) AS id_value,
           left(error_message, 500) AS message, fetched_at
    FROM last_tries WHERE error_message IS NOT NULL AND id_column IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint_prefix, id_column, id_value
                               ORDER BY fetched_at DESC, response_id DESC) = 1
),
stored AS (
    FROM failed_api_calls
    QUALIFY row_number() OVER (PARTITION BY endpoint_prefix, id_column, id_value
                               ORDER BY failed_at DESC NULLS LAST, id DESC) = 1
)
SELECT endpoint_prefix, id_column, id_value,
       coalesce(id, (SELECT coalesce(max(id), 0) FROM failed_api_calls) + row_number() OVER (
           PARTITION BY id ORDER BY endpoint_prefix, id_column, id_value)) AS id,
       coalesce(message, error_message) AS error_message, coalesce(fetched_at, failed_at)
           AS failed_at
FROM stored FULL JOIN batch USING (endpoint_prefix, id_column, id_value)
