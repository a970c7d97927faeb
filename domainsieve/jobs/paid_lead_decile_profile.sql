-- uses: traffic_sizing
WITH tiled AS (
    SELECT month, lead10k_paid_prod AS value,
           ntile(10) OVER (PARTITION BY month ORDER BY lead10k_paid_prod NULLS FIRST, domainname, session_hit_cnt) AS tile
    FROM traffic_sizing
)
SELECT month, tile::INT AS ntile_num, count(*) AS row_count,
       min(value) AS min, max(value) AS max, avg(value) AS avg, var_samp(value) AS var
FROM tiled
GROUP BY ALL
