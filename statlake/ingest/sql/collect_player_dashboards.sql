WITH
-- include: replies
,
wanted AS (
    SELECT league_name, player_id, season FROM master_players
    WHERE player_id IS NOT NULL AND season IS NOT NULL
    EXCEPT SELECT league_name, player_id, season FROM keyed_stats
    WHERE endpoint_name = 'PlayerSplitsDashboard'
),
latest AS (
    SELECT *, p_player_id AS player_id, p_season AS season
    FROM replies WHERE endpoint_name = 'PlayerSplitsDashboard'
    QUALIFY row_number() OVER (PARTITION BY league_name, p_player_id, p_season
                               ORDER BY fetched_at DESC, response_id DESC) = 1
),
valid_datasets AS (
    SELECT response_id, dataset_pos, count(*) AS n FROM dataset_rows GROUP BY ALL
    HAVING bool_and('playerid' NOT IN names OR p_player_id IS NOT DISTINCT FROM try_cast(
               regexp_extract(cells[list_position(names, 'playerid')], '^-?\d+$') AS BIGINT))
       AND bool_and('season' NOT IN names
                    OR p_season IS NOT DISTINCT FROM cells[list_position(names, 'season')])
),
kept AS (SELECT response_id, count(*) AS kept_sets, sum(n) AS kept_rows
    FROM valid_datasets GROUP BY ALL)
SELECT league_name, player_id, season,
       CASE WHEN player_id <= 0 THEN 'invalid' WHEN response_id IS NULL THEN 'not_fetched'
            WHEN error_message IS NOT NULL THEN 'error' WHEN NOT has_data THEN 'empty'
            WHEN kept_sets IS NULL THEN 'rejected' ELSE 'stored' END AS outcome,
       if(outcome = 'stored', kept_sets, 0) AS datasets_stored,
       if(outcome = 'stored', kept_rows, 0)::BIGINT AS rows_stored
FROM wanted LEFT JOIN latest USING (league_name, player_id, season)
    LEFT JOIN kept USING (response_id)
