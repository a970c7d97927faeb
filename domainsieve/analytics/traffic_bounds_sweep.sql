-- uses: discover_segment_visits, domain_backtest, earlier_traffic
WITH settings AS (
    SELECT *, unnest([10, 20, 40]) AS max_cvr_pct
    FROM (
        SELECT *, unnest([5, 10, 20]) AS max_lead10k
        FROM (SELECT DISTINCT month, unnest([12960, 51840, 207360])::BIGINT AS min_hits FROM domain_backtest)
    )
), survivors AS (
    SELECT settings.*, domainname, segment
    FROM domain_backtest JOIN earlier_traffic USING (month, domainname) JOIN settings USING (month)
    WHERE session_hit_cnt BETWEEN min_hits AND 71280000
      AND lead10k_all_prod <= max_lead10k AND cvr_all_prod <= max_cvr_pct / 100
)
SELECT month, min_hits, max_lead10k, max_cvr_pct, count(DISTINCT domainname) AS domains, count(DISTINCT id) AS subscribers
FROM settings
LEFT JOIN survivors USING (month, min_hits, max_lead10k, max_cvr_pct)
LEFT JOIN discover_segment_visits USING (month, domainname, segment)
GROUP BY ALL
