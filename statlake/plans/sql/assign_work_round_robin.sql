WITH
-- include: game_requests
SELECT endpoint_name, league_name, game_id,
       row_number() OVER (ORDER BY catalog_pos, league_name, game_id, endpoint_name) - 1
           AS item_index,
       (item_index % 8)::INT AS worker_no, item_index // 8 + 1 AS worker_pos
FROM game_requests WHERE is_core AND NOT in_primary
