WITH catalog AS (
    SELECT endpoint_name, list_transform(
        coalesce(required_params, []), lambda p: regexp_replace(p, '_nullable$', '')) AS required
    FROM endpoints
),
keyed AS (
    SELECT league_name, endpoint_name, game_id, NULL::BIGINT AS player_id, NULL::BIGINT AS team_id,
           NULL::VARCHAR AS season, NULL::VARCHAR AS season_type, dataset, data_collected_date
    FROM game_stats JOIN catalog USING (endpoint_name)
    WHERE list_contains(required, 'game_id') AND game_id IS NOT NULL
    UNION ALL
    SELECT league_name, endpoint_name, NULL,
           if(list_contains(required, 'player_id'), player_id, NULL) AS p,
           if(list_contains(required, 'team_id'), team_id, NULL) AS t,
           if(list_contains(required, 'season'), season, NULL) AS s,
           if(list_contains(required, 'season_type'), season_type, NULL) AS y,
           dataset, data_collected_date
    FROM keyed_stats JOIN catalog USING (endpoint_name)
    WHERE NOT list_contains(required, 'game_id')
      AND list_count([p::VARCHAR, t::VARCHAR, s, y]) = nullif(
          len(list_intersect(required, ['player_id', 'team_id', 'season', 'season_type'])), 0)
)
SELECT * EXCLUDE (dataset, data_collected_date), list(DISTINCT dataset ORDER BY dataset) AS datasets,
       count(*) AS row_count, max(data_collected_date) AS last_collected_at
FROM keyed GROUP BY ALL
