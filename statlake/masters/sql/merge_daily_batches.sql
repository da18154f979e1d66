WITH
-- include: replies
,
-- include: listings
,
batches AS (
    SELECT response_id, 1 + (fetched_at >= '2026-02-27')::INT + (fetched_at >= '2026-02-28')::INT
        AS batch_no
    FROM replies
),
games AS (
    SELECT batch_no, league_name, game_id, game_date, response_id, age
    FROM listed_games JOIN batches USING (response_id)
),
-- Each batch's date limit follows from the dates that the batches before it have left.
dates_0 AS (SELECT league_name, game_id, game_date FROM master_games),
games_1 AS (
    FROM games LEFT JOIN (SELECT league_name, max(game_date) AS mark FROM dates_0 GROUP BY ALL)
        USING (league_name)
    WHERE batch_no = 1 AND (mark IS NULL OR game_date > mark)
    QUALIFY game_id IS NULL OR age = min(age) OVER (PARTITION BY league_name, game_id)
),
dates_1 AS (
    FROM dates_0 ANTI JOIN games_1 USING (league_name, game_id)
    UNION ALL SELECT league_name, game_id, game_date FROM games_1
),
games_2 AS (
    FROM games LEFT JOIN (SELECT league_name, max(game_date) AS mark FROM dates_1 GROUP BY ALL)
        USING (league_name)
    WHERE batch_no = 2 AND (mark IS NULL OR game_date > mark)
    QUALIFY game_id IS NULL OR age = min(age) OVER (PARTITION BY league_name, game_id)
),
dates_2 AS (
    FROM dates_1 ANTI JOIN games_2 USING (league_name, game_id)
    UNION ALL SELECT league_name, game_id, game_date FROM games_2
),
games_3 AS (
    FROM games LEFT JOIN (SELECT league_name, max(game_date) AS mark FROM dates_2 GROUP BY ALL)
        USING (league_name)
    WHERE batch_no = 3 AND (mark IS NULL OR game_date > mark)
    QUALIFY game_id IS NULL OR age = min(age) OVER (PARTITION BY league_name, game_id)
),
last_tries AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at DESC, response_id DESC) AS age
    FROM replies JOIN batches USING (response_id)
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, request_id ORDER BY attempt DESC, response_id DESC) = 1
),
offered AS (
    SELECT batch_no, 'master_games' AS table_name, league_name AS scope, game_id AS id_value,
           '' AS qualifier, response_id, age
    FROM (FROM games_1 UNION ALL FROM games_2 UNION ALL FROM games_3)
    UNION ALL
    SELECT batch_no, 'master_players', league_name, player_id::VARCHAR, p_season, response_id, age
    FROM listed_players JOIN batches USING (response_id)
    UNION ALL
    SELECT batch_no, 'master_teams', league_name, team_id::VARCHAR, '', response_id, age
    FROM listed_teams JOIN batches USING (response_id)
    UNION ALL
    SELECT batch_no, 'failed_api_calls', lower(league_name || '_' || endpoint_name),
           coalesce(p_player || '_' || p_season, p_game, p_player, p_team) AS id_value,
           CASE WHEN p_player || p_season IS NOT NULL THEN 'player_season_combinations'
                WHEN p_game IS NOT NULL THEN 'game_id' WHEN p_player IS NOT NULL THEN 'player_id'
                ELSE 'team_id' END,
           response_id, age
    FROM last_tries WHERE error_message IS NOT NULL AND id_value IS NOT NULL
),
stored AS (
    SELECT *, count(*) AS copies, if(table_name = 'failed_api_calls', 1, count(*)) AS staying
    FROM (
        SELECT 'master_games' AS table_name, league_name AS scope, game_id AS id_value,
               '' AS qualifier
        FROM master_games
        UNION ALL SELECT 'master_players', league_name, player_id::VARCHAR, season FROM master_players
        UNION ALL SELECT 'master_teams', league_name, team_id::VARCHAR, '' FROM master_teams
        UNION ALL SELECT 'failed_api_calls', endpoint_prefix, id_value, id_column FROM failed_api_calls
    )
    GROUP BY table_name, scope, id_value, qualifier
),
written AS (
    SELECT *, id_value || qualifier IS NOT NULL AS has_key,
           CASE WHEN batch_no = min(batch_no) OVER (PARTITION BY table_name) THEN coalesce(copies, 0)
                ELSE coalesce(staying, (has_key AND batch_no > min(batch_no) OVER same_key)::INT)
           END AS rows_before
    FROM offered LEFT JOIN stored USING (table_name, scope, id_value, qualifier)
    WINDOW same_key AS (PARTITION BY table_name, scope, id_value, qualifier)
    QUALIFY NOT has_key
         OR age = min(age) OVER (PARTITION BY batch_no, table_name, scope, id_value, qualifier)
)
SELECT batch_no, table_name, scope, id_value,
       if(table_name IN ('master_games', 'master_teams'), NULL, qualifier) AS qualifier,
       response_id, rows_before, if(rows_before = 0, 'inserted', 'updated') AS change,
       (coalesce(size, 0) + count(*) FILTER (rows_before = 0) OVER (
           PARTITION BY table_name ORDER BY batch_no))::BIGINT AS table_rows
FROM written
LEFT JOIN (SELECT table_name, sum(staying) AS size FROM stored GROUP BY ALL) USING (table_name)
QUALIFY has_key
