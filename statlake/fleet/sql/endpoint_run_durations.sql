WITH lines AS (
    SELECT DISTINCT worker_ip, line_no, string_split(log_line, ' ') AS words,
           try_strptime(substr(log_line, 2, 19), '%Y-%m-%d %H:%M:%S') AS logged_at
    FROM worker_logs
    WHERE log_name = 'runner.log' AND logged_at IS NOT NULL AND regexp_full_match(
        log_line, '\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\] \[-?\d+/-?\d+\] '
                  || '(Starting \S+|Completed \S+|FAILED \S+ \(exit code -?\d+\))')
),
paired AS (
    SELECT *, lead(words) OVER in_file AS next_words, lead(logged_at) OVER in_file AS next_at
    FROM lines WINDOW in_file AS (PARTITION BY worker_ip ORDER BY line_no)
),
runs AS (
    SELECT *, if(next_words[5] = words[5], nullif(next_words[4], 'Starting'), NULL) AS ending
    FROM paired WHERE words[4] = 'Starting'
)
SELECT worker_ip, line_no, words[5] AS endpoint_name, logged_at AS started_at,
       if(ending IS NULL, NULL, next_at) AS ended_at, coalesce(lower(ending), 'unfinished')
           AS outcome,
       CASE ending WHEN 'Completed' THEN 0
                   WHEN 'FAILED' THEN try_cast(rtrim(next_words[8], ')') AS INT) END AS exit_code,
       date_diff('second', logged_at, ended_at) AS duration_seconds
FROM runs
