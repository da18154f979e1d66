-- The distinct responses with their parameters, their datasets, and the datasets' rows.
reply_json AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc,
           CASE WHEN json_valid(params) AND regexp_matches(params, '^\s*\{') THEN params
                ELSE '{}' END AS p
    FROM api_responses
),
replies AS (
    SELECT *,
           coalesce(json_type(doc, '$.datasets') = 'ARRAY' AND len(list_filter(
               json_extract(doc, '$.datasets[*]'),
               lambda d: (json_type(d, '$.headers') = 'ARRAY' AND json_type(d, '$.rows') = 'ARRAY'
                          AND list_has_all(['VARCHAR'], json_type(d, '$.headers[*]'))
                          AND list_has_all(['ARRAY'], json_type(d, '$.rows[*]'))) IS NOT TRUE
           )) = 0, false) AS readable,
           CASE WHEN readable THEN len(json_extract(doc, '$.datasets[*].rows[*]')) END AS all_rows,
           coalesce(all_rows > 0, false) AS has_data,
           p ->> if(json_exists(p, 'game_id'), 'game_id', 'game_id_nullable') AS p_game,
           p ->> if(json_exists(p, 'player_id'), 'player_id', 'player_id_nullable') AS p_player,
           p ->> if(json_exists(p, 'team_id'), 'team_id', 'team_id_nullable') AS p_team,
           p ->> if(json_exists(p, 'season'), 'season', 'season_nullable') AS p_season,
           p ->> if(json_exists(p, 'season_type'), 'season_type', 'season_type_nullable') AS p_type,
           try_cast(regexp_extract(p_player, '^-?\d+$') AS BIGINT) AS p_player_id
    FROM reply_json
),
datasets AS (
    SELECT * EXCLUDE (item),
           json_extract_string(item, '$.headers[*]') AS headers,
           list_transform(
               headers, lambda h: lower(regexp_replace(h, '[^A-Za-z0-9]', '', 'g'))) AS names,
           json_extract(item, '$.rows[*]') AS data_rows,
           len(data_rows) AS row_count,
           if(dataset_pos < 26, '', chr(96 + dataset_pos // 26))
               || chr(97 + dataset_pos % 26) AS suffix
    FROM (
        SELECT * EXCLUDE (body, doc),
               unnest(json_extract(doc, '$.datasets[*]')) AS item,
               unnest(range(json_array_length(doc, '$.datasets')::BIGINT))::INT AS dataset_pos
        FROM replies WHERE readable
    )
),
dataset_rows AS (
    SELECT * EXCLUDE (data_rows),
           json_extract_string(unnest(data_rows), '$[*]') AS cells,
           json_extract(unnest(data_rows), '$[*]')::VARCHAR[] AS json_cells,
           unnest(range(row_count))::INT AS row_pos
    FROM datasets
)
