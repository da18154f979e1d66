WITH
-- include: replies
,
listed_ids AS (
-- include: masters.collect_master_endpoints
),
whole_ids AS (SELECT *, try_cast(regexp_extract(entity_id, '^-?\d+$') AS BIGINT) AS id FROM listed_ids),
before AS (
-- include: plans.plan_missing_work
),
open_requests AS (
    WITH master_games AS (
        SELECT league_name, game_id FROM main.master_games
        UNION SELECT league_name, entity_id FROM listed_ids WHERE master = 'game_id'
    ), master_players AS (
        SELECT league_name, player_id FROM main.master_players
        UNION SELECT league_name, id FROM whole_ids WHERE master = 'player_id'
    ), master_teams AS (
        SELECT league_name, team_id FROM main.master_teams
        UNION SELECT league_name, id FROM whole_ids WHERE master = 'team_id'
    )
    FROM (
-- include: plans.plan_missing_work
    )
),
-- include: planned_answers
SELECT league_name, endpoint_name,
       (SELECT count(*) FROM before b
        WHERE b.league_name = a.league_name AND b.endpoint_name = a.endpoint_name) AS planned_before,
       count(*) AS planned, count(answer_rows) AS answered,
       coalesce(sum(answer_rows), 0)::BIGINT AS rows_added,
       count(*) FILTER (
           answer_rows IS NULL
           OR coalesce(game_id, player_id::VARCHAR, team_id::VARCHAR, season) IS NULL
       ) AS remaining
FROM planned_answers a GROUP BY league_name, endpoint_name
