-- uses: domain_backtest, earlier_traffic
SELECT month, domainname, session_hit_cnt, segment,
       CASE WHEN coalesce(session_hit_cnt, 0) <= 0 THEN 'no_hits'
            WHEN session_hit_cnt < 51840 THEN 'too_small'
            WHEN session_hit_cnt > 71280000 THEN 'too_large'
            WHEN lead10k_all_prod IS NULL OR lead10k_all_prod > 10 THEN 'lead_rate'
            WHEN cvr_all_prod IS NULL OR cvr_all_prod > 0.2 THEN 'conversion_rate' END AS reason
FROM domain_backtest LEFT JOIN earlier_traffic USING (month, domainname)
WHERE reason IS NOT NULL
