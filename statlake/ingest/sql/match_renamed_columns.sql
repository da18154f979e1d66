WITH RECURSIVE
-- include: replies
,
filled AS (
    SELECT endpoint_name, dataset_pos, names, first_value(names) OVER (
        PARTITION BY endpoint_name, dataset_pos ORDER BY fetched_at, response_id) AS baseline
    FROM datasets WHERE row_count > 0
),
drifting AS (
    SELECT DISTINCT endpoint_name, dataset_pos, name, list_contains(baseline, name) AS is_old
    FROM (SELECT *, unnest(names || baseline) AS name FROM filled)
    WHERE list_contains(baseline, name) <> list_contains(names, name)
),
shares AS (
    SELECT endpoint_name, dataset_pos, name, text,
           count(*) / sum(count(*)) OVER (PARTITION BY endpoint_name, dataset_pos, name) AS share
    FROM (SELECT *, cells[list_position(names, name)] AS text
          FROM dataset_rows JOIN drifting USING (endpoint_name, dataset_pos))
    WHERE text IS NOT NULL GROUP BY endpoint_name, dataset_pos, name, text
),
common AS (
    SELECT endpoint_name, dataset_pos, o.name AS old_name, n.name AS new_name,
           sum(least(o.share, n.share)) AS shared
    FROM shares o JOIN shares n USING (endpoint_name, dataset_pos, text) GROUP BY ALL
),
apart AS (
    SELECT endpoint_name, dataset_pos, o.name AS old_name, n.name AS new_name
    FROM drifting o JOIN drifting n USING (endpoint_name, dataset_pos)
    JOIN (SELECT DISTINCT * FROM filled) USING (endpoint_name, dataset_pos)
    WHERE o.is_old AND NOT n.is_old
    GROUP BY ALL HAVING NOT bool_or(list_has_all(names, [o.name, n.name]))
),
candidates AS (
    SELECT * EXCLUDE (shared), coalesce(shared, 0) AS overlap,
           list_has_all(['personid', 'playerid'], [old_name, new_name]) AS is_known,
           row_number() OVER (PARTITION BY endpoint_name, dataset_pos ORDER BY
               is_known DESC, round(overlap, 12) DESC, old_name, new_name) AS turn
    FROM apart LEFT JOIN common USING (endpoint_name, dataset_pos, old_name, new_name)
    WHERE is_known OR round(overlap, 12) >= 0.5
),
walk(endpoint_name, dataset_pos, turn, used, is_taken) AS (
    SELECT DISTINCT endpoint_name, dataset_pos, 0::BIGINT, []::VARCHAR[], false FROM candidates
    UNION ALL
    SELECT c.endpoint_name, c.dataset_pos, c.turn,
           if(list_has_any(used, [old_name, new_name]), used, used || [old_name, new_name]),
           NOT list_has_any(used, [old_name, new_name])
    FROM walk w JOIN candidates c
        ON c.endpoint_name = w.endpoint_name AND c.dataset_pos = w.dataset_pos
            AND c.turn = w.turn + 1
),
renames AS (FROM candidates JOIN walk USING (endpoint_name, dataset_pos, turn) WHERE is_taken)
SELECT endpoint_name, dataset_pos, old_name, new_name, 'renamed' AS change, overlap FROM renames
UNION ALL
SELECT endpoint_name, dataset_pos, if(is_old, name, NULL), if(is_old, NULL, name),
       if(is_old, 'omitted', 'added'), NULL
FROM drifting
ANTI JOIN (SELECT *, unnest([old_name, new_name]) AS name FROM renames)
    USING (endpoint_name, dataset_pos, name)
