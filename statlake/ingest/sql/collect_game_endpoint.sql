WITH
-- include: replies
,
missing AS (
    SELECT league_name, game_id AS p_game FROM master_games
    WHERE try_cast(regexp_extract(season, '^(\d{4})(-\d\d)?$', 1) AS INT) BETWEEN 1996 AND 2025
    EXCEPT SELECT league_name, game_id FROM game_stats
    WHERE endpoint_name = 'GameBoxBasicV3' AND dataset = 'a'
),
chosen AS (
    SELECT *, list_transform(cells, lambda c: try_cast(regexp_extract(c, '^-?\d+$') AS BIGINT)) AS n
    FROM dataset_rows SEMI JOIN missing USING (league_name, p_game)
    WHERE endpoint_name = 'GameBoxBasicV3' AND dataset_pos = 0
    QUALIFY rank() OVER (PARTITION BY league_name, p_game ORDER BY fetched_at, response_id) = 1
)
SELECT league_name, p_game AS game_id, row_pos, n[list_position(names, 'teamid')] AS team_id,
       n[list_position(names, 'playerid')] AS player_id,
       cells[list_position(names, 'timeplayed')] AS time_played,
       n[list_position(names, 'points')] AS points, n[list_position(names, 'rebounds')] AS rebounds,
       n[list_position(names, 'assists')] AS assists,
       n[least(list_position(names, 'turnovers'), list_position(names, 'to'))] AS turnovers,
       fetched_at AS data_collected_date
FROM chosen
