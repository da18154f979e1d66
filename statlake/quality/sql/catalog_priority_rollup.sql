WITH entries AS (
    SELECT endpoint_name, coalesce(priority, 'unknown') AS priority, latest_version,
           (SELECT count(*) FROM game_stats s WHERE s.endpoint_name = e.endpoint_name)
           + (SELECT count(*) FROM keyed_stats s WHERE s.endpoint_name = e.endpoint_name) AS stored
    FROM endpoints e
)
SELECT priority,
       coalesce(list_position(['high', 'medium', 'low', 'unknown', 'None'], priority), 6)
           AS sort_pos,
       count(*) AS endpoint_count, list(endpoint_name ORDER BY endpoint_name) AS endpoint_names,
       count(*) FILTER (latest_version) AS latest_count,
       endpoint_count - latest_count AS older_count, sum(stored)::BIGINT AS stored_rows
FROM entries GROUP BY priority
