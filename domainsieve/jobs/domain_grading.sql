-- uses: traffic_sizing
WITH tiled AS (
    SELECT *,
           ntile(10) OVER (PARTITION BY month ORDER BY filledform_all_prod, domainname, session_hit_cnt) AS ff,
           ntile(10) OVER (PARTITION BY month ORDER BY ctr_all_prod NULLS FIRST, domainname, session_hit_cnt) AS ctr,
           ntile(10) OVER (PARTITION BY month ORDER BY cvr_all_prod, domainname, session_hit_cnt) AS cvr,
           ntile(10) OVER (PARTITION BY month ORDER BY lead10k_all_prod, domainname, session_hit_cnt) AS leads,
           ntile(10) OVER (PARTITION BY month ORDER BY tps, domainname, session_hit_cnt) AS traffic
    FROM traffic_sizing
)
SELECT CASE WHEN ff >= 8 AND leads >= 6 AND (ctr >= 7 OR cvr >= 6 OR traffic >= 8) THEN '1.high'
            WHEN ff >= 6 AND leads >= 6 AND (ctr >= 5 OR cvr >= 4 OR traffic >= 4) THEN '2.mid'
            ELSE '3.low' END AS risk_group,
       domainname, segment, COLUMNS('_all_prod$'), tps,
       ff::INT AS filledform_all_prod_ntile, ctr::INT AS ctr_all_prod_ntile, cvr::INT AS cvr_all_prod_ntile,
       leads::INT AS lead10k_all_prod_ntile, traffic::INT AS tps_ntile, month, session_hit_cnt
FROM tiled
