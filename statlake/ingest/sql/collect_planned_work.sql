WITH
-- include: replies
,
open_requests AS (
-- include: plans.plan_missing_work
),
-- include: planned_answers
SELECT league_name, endpoint_name, count(*) AS planned, count(answer_rows) AS collected,
       coalesce(sum(answer_rows), 0)::BIGINT AS rows_stored, planned - collected AS still_open
FROM planned_answers GROUP BY league_name, endpoint_name
