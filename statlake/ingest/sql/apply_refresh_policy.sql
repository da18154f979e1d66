WITH
-- include: replies
,
target AS (
    SELECT league_name, player_id, season, group_value, games_played, minutes_played, points,
           data_collected_date
    FROM keyed_stats WHERE endpoint_name = 'PlayerClutchDashboard' AND dataset = 'a'
),
incoming AS (
    SELECT league_name, p_player_id AS player_id, p_season AS season,
           cells[list_position(names, 'groupvalue')],
           try_cast(regexp_extract(cells[list_position(names, 'gamesplayed')], '^-?\d+$')
               AS BIGINT),
           try_cast(regexp_extract(cells[list_position(names, 'minutesplayed')], '^[-+.\deE]+$')
                    AS DOUBLE),
           try_cast(regexp_extract(cells[list_position(names, 'points')], '^-?\d+$') AS BIGINT),
           fetched_at
    FROM dataset_rows
    WHERE endpoint_name = 'PlayerClutchDashboard' AND dataset_pos = 0
      AND p_player_id IS NOT NULL AND p_season IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY league_name, p_player_id, p_season
                         ORDER BY fetched_at DESC, response_id DESC) = 1
),
kept AS (
    FROM target ANTI JOIN (FROM incoming WHERE regexp_full_match(season, '2025(-\d\d)?'))
        USING (league_name, player_id, season)
)
FROM kept UNION ALL FROM incoming ANTI JOIN kept USING (league_name, player_id, season)
