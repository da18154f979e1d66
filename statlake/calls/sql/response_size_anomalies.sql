WITH
-- include: replies
,
sized AS (
    SELECT response_id, endpoint_name, league_name, all_rows AS row_count,
           quantile_disc(nullif(all_rows, 0), 0.5) OVER (PARTITION BY endpoint_name) AS median_rows
    FROM replies JOIN endpoints USING (endpoint_name) WHERE readable AND master IS NULL
)
SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN row_count < median_rows / 2 THEN 'small'
               WHEN row_count > median_rows * 2 THEN 'large' END AS anomaly
FROM sized WHERE median_rows IS NOT NULL AND anomaly IS NOT NULL
