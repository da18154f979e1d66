WITH
-- include: replies
,
earliest AS (
    SELECT *, cells[list_position(names, 'timeplayed')] AS clock,
           list_transform(['playerid', 'teamid', 'points', 'rebounds', 'assists'], lambda n:
               try_cast(regexp_extract(cells[list_position(names, n)], '^-?\d+$') AS BIGINT)
           ) AS figures
    FROM dataset_rows
    WHERE endpoint_name = 'GameBoxBasicV3' AND dataset_pos = 0 AND p_game IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY league_name, p_game ORDER BY fetched_at, response_id) = 1
),
lines AS (
    SELECT *, p_game AS game_id, figures[1] AS player_id FROM earliest WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_name, game_id, player_id ORDER BY row_pos DESC) = 1
),
games AS (
    SELECT league_name, game_id, max(game_date) AS game_date,
           max(season) FILTER (regexp_full_match(season, '\d{4}(-\d\d)?')) AS season
    FROM master_games GROUP BY ALL
)
SELECT league_name, game_id, player_id, figures[2] AS team_id, season, game_date,
       CASE WHEN regexp_full_match(clock, '\d+:\d\d')
            THEN split_part(clock, ':', 1)::DOUBLE + split_part(clock, ':', 2)::DOUBLE / 60
       END AS minutes_played,
       figures[3] AS points, figures[4] AS rebounds, figures[5] AS assists,
       fetched_at AS data_collected_date,
       league_name NOT IN (SELECT league_name FROM player_game_logs) AS league_was_blocked
FROM lines ANTI JOIN player_game_logs USING (league_name, game_id, player_id)
    LEFT JOIN games USING (league_name, game_id)
