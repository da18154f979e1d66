WITH
-- include: replies
,
box AS (
    SELECT *, list_transform(cells, lambda c: try_cast(regexp_extract(c, '^-?\d+$') AS BIGINT))
        AS n,
           list_transform(cells, lambda c: try_cast(regexp_extract(c, '^[-+.\deE]+$') AS DOUBLE))
               AS x
    FROM dataset_rows WHERE endpoint_name = 'GameBoxAdvancedV3' AND dataset_pos = 0
)
SELECT response_id, row_pos, league_name,
       if('gameid' IN names, cells[list_position(names, 'gameid')], p_game) AS game_id,
       n[list_position(names, 'teamid')] AS team_id, n[list_position(names, 'playerid')]
           AS player_id,
       cells[list_position(names, 'jersey')] AS jersey, x[list_position(names, 'rating')] AS rating,
       n[list_position(names, 'pace')] AS pace,
       CASE lower(cells[list_position(names, 'starter')]) WHEN 'true' THEN true
                                                          WHEN 'false' THEN false END AS starter,
       x[list_position(names, 'usg')] AS usg, fetched_at AS data_collected_date
FROM box
