WITH
-- include: replies
,
texts AS (
    SELECT endpoint_name, params, p, count(DISTINCT request_id) AS requests
        FROM replies GROUP BY ALL
),
entries AS (
    SELECT p, name, p ->> name AS text, json_type(p -> name) = 'VARCHAR' AS is_quoted,
           regexp_full_match(text, '\d+') AND trim(text, '0') <> '' AS is_positive
    FROM (SELECT DISTINCT p, unnest(json_keys(p)) AS name FROM texts)
),
offences AS (
    SELECT p,
           list(name ORDER BY name) FILTER (
               text IS NULL OR name = 'game_id' AND NOT (is_quoted AND length(text) >= 10)
               OR name IN ('player_id', 'team_id') AND NOT is_positive) AS by_strict,
           list(name ORDER BY name) FILTER (
               text IS NULL
               OR contains(name, 'game_id') AND is_quoted AND NOT regexp_full_match(text, '\d{8,}')
               OR regexp_matches(name, '(player|team)_id') AND NOT is_positive) AS by_loose
    FROM entries GROUP BY p
)
SELECT endpoint_name, params, requests, by_strict IS NULL AS strict_valid,
       coalesce(by_strict, []) AS strict_bad,
       by_loose IS NULL AND len(json_keys(p)) > 0 AS loose_valid, coalesce(by_loose, [])
           AS loose_bad
FROM texts LEFT JOIN offences USING (p)
