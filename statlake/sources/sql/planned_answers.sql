-- Each open request with the rows of its earliest good reply. Needs the replies and open_requests.
misdirected AS (
    SELECT response_id,
           bool_or('playerid' IN names AND p_player_id IS DISTINCT FROM try_cast(
               regexp_extract(cells[list_position(names, 'playerid')], '^-?\d+$') AS BIGINT)
           ) AS other_player,
           bool_or('season' IN names
                   AND p_season IS DISTINCT FROM cells[list_position(names, 'season')]
           ) AS other_season
    FROM dataset_rows GROUP BY ALL HAVING min(dataset_pos) = 0
),
planned_answers AS (
    SELECT o.*, first(all_rows ORDER BY fetched_at, response_id) AS answer_rows
    FROM open_requests o LEFT JOIN (FROM replies JOIN misdirected USING (response_id)) a
        ON a.league_name = o.league_name AND a.endpoint_name = o.endpoint_name
       AND (game_id IS NULL OR game_id = p_game)
       AND (player_id IS NULL OR player_id = p_player_id AND NOT other_player)
       AND (team_id IS NULL OR team_id = try_cast(regexp_extract(p_team, '^-?\d+$') AS BIGINT))
       AND (season IS NULL OR season = p_season AND NOT other_season)
       AND (season_type IS NULL OR season_type = p_type)
    GROUP BY ALL
)
