-- uses: domain_backtest, earlier_traffic
SELECT domainname, segment, COLUMNS('_all_prod$'), session_hit_cnt, session_hit_cnt / 1296000 AS tps,
       lead10k_paid_prod, month
FROM domain_backtest JOIN earlier_traffic USING (month, domainname)
WHERE session_hit_cnt BETWEEN 51840 AND 71280000 AND lead10k_all_prod <= 10 AND cvr_all_prod <= 0.2
