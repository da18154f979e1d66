WITH current_plays AS (
    FROM game_stats
    WHERE endpoint_name = 'GamePlaysV3' AND dataset = 'a'
      AND game_id IS NOT NULL AND action_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_name, game_id, action_number
        ORDER BY data_collected_date DESC NULLS LAST, points DESC NULLS LAST,
                 team_id DESC NULLS LAST) = 1
)
SELECT league_name, game_id, team_id, count(*) AS plays, sum(coalesce(points, 0))::BIGINT AS points,
       max(action_number) AS last_action
FROM current_plays GROUP BY ALL
