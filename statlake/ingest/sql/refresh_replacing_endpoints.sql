WITH
-- include: replies
,
replacing AS (
    SELECT endpoint_name,
           list_transform(coalesce(required_params, []),
                          lambda p: regexp_replace(coalesce(p, ''), '_nullable$', '')) AS needs
    FROM endpoints WHERE policy = 'replacing' AND master IS NULL AND priority <> 'None'
),
named AS (
    SELECT *, try_cast(regexp_extract(p_team, '^-?\d+$') AS BIGINT) AS p_team_id,
           list_transform(
               ['playerid', 'teamid', 'gamesplayed', 'points', 'minutesplayed', 'season',
                'seasontype', 'groupvalue'],
               lambda n: cells[coalesce(list_position(names, n), list_position(names, n || 'nullable'))]
           ) AS texts,
           list_transform(texts, lambda t: try_cast(regexp_extract(t, '^-?\d+$') AS BIGINT)) AS wholes
    FROM dataset_rows JOIN replacing USING (endpoint_name)
),
keyed AS (
    SELECT *, [league_name, endpoint_name, if('player_id' IN needs, p_player_id::VARCHAR, ''),
               if('team_id' IN needs, p_team_id::VARCHAR, ''), if('season' IN needs, p_season, ''),
               if('season_type' IN needs, p_type, '')] AS key
    FROM named WHERE list_count(key) = 6
    QUALIFY min(dataset_pos) OVER (PARTITION BY response_id) = 0 AND NOT bool_or(
        'player_id' IN needs AND list_has_any(names, ['playerid', 'playeridnullable'])
            AND wholes[1] IS DISTINCT FROM p_player_id
        OR 'season' IN needs AND list_has_any(names, ['season', 'seasonnullable'])
            AND texts[6] IS DISTINCT FROM p_season
    ) OVER (PARTITION BY response_id)
),
incoming AS (
    SELECT endpoint_name, suffix AS dataset, league_name,
           if('player_id' IN needs, p_player_id, wholes[1]), if('team_id' IN needs, p_team_id, wholes[2]),
           if('season' IN needs, p_season, texts[6]), if('season_type' IN needs, p_type, texts[7]),
           texts[8], wholes[3], try_cast(regexp_extract(texts[5], '^[-+.\deE]+$') AS DOUBLE),
           wholes[4], fetched_at, key,
           'season' NOT IN needs OR regexp_full_match(p_season, '2025(-\d\d)?') AS replaces
    FROM keyed
    QUALIFY rank() OVER (PARTITION BY key ORDER BY fetched_at DESC, response_id DESC) = 1
),
stored AS (
    SELECT keyed_stats.*,
           [league_name, endpoint_name, if('player_id' IN needs, player_id::VARCHAR, ''),
            if('team_id' IN needs, team_id::VARCHAR, ''), if('season' IN needs, season, ''),
            if('season_type' IN needs, season_type, '')] AS key
    FROM keyed_stats LEFT JOIN replacing USING (endpoint_name)
),
kept AS (FROM stored ANTI JOIN (FROM incoming WHERE replaces) USING (key))
SELECT * EXCLUDE (key) FROM kept
UNION ALL SELECT * EXCLUDE (key, replaces) FROM incoming ANTI JOIN kept USING (key, dataset)
