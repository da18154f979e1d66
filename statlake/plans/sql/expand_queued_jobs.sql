WITH work AS (
-- include: plans.plan_missing_work
),
phrases AS (
    SELECT id, endpoint_name,
           regexp_extract_all(regexp_replace(coalesce(extra_args, ''), '\s+', ' ', 'g') || ' ',
                              '--(?:league|since-season|until-season|max-items) \S*|\S+') AS said
    FROM job_queue WHERE status = 'pending'
),
given AS (
    SELECT id, endpoint_name, '--test-mode' IN said AS test_mode,
           list_transform(['--league ', '--since-season ', '--until-season ', '--max-items '],
               lambda o: split_part(list_filter(said, lambda s: starts_with(s, o))[-1], ' ', 2)
           ) AS texts
    FROM phrases
),
jobs AS (
    SELECT id, endpoint_name, coalesce(texts[1], 'Apex') AS league_name, test_mode,
           try_cast(left(texts[2], 4) AS INT) AS since, try_cast(left(texts[3], 4) AS INT) AS until,
           coalesce(nullif(try_cast(texts[4] AS DOUBLE), 0), 10) AS max_items
    FROM given
    WHERE coalesce(regexp_full_match(texts[2], '\d{4}(-\d\d)?'), true)
      AND coalesce(regexp_full_match(texts[3], '\d{4}(-\d\d)?'), true)
      AND coalesce(regexp_full_match(texts[4], '\d+'), true)
),
covered AS (
    SELECT w.*, id FROM work w JOIN jobs j USING (league_name, endpoint_name)
    WHERE game_id IS NULL OR coalesce(since, until) IS NULL OR EXISTS (
        FROM master_games m
        WHERE m.league_name = w.league_name AND m.game_id = w.game_id
          AND try_cast(regexp_extract(m.season, '^(\d{4})(-\d\d)?$', 1) AS INT)
              BETWEEN coalesce(since, 0) AND coalesce(until, 9999)
    )
    QUALIFY NOT test_mode OR max_items >= row_number() OVER (
        PARTITION BY id ORDER BY game_id, player_id, team_id, season, season_type)
)
SELECT * EXCLUDE (id), min(id) AS job_id, count(*) AS covering_jobs FROM covered GROUP BY ALL
