-- uses: discover_segment_visits, domain_backtest
WITH complete AS (
    SELECT *, count(*) OVER (PARTITION BY month, domainname, segment) AS ids
    FROM discover_segment_visits
    WHERE id IS NOT NULL AND segment IS NOT NULL AND domainname IS NOT NULL
)
SELECT month, domainname, list(DISTINCT v.segment ORDER BY v.segment) AS segments, count(DISTINCT id) AS subscribers,
       first(v.segment ORDER BY ids DESC, v.segment) AS largest_segment, any_value(b.segment) AS kept_segment
FROM complete v LEFT JOIN domain_backtest b USING (month, domainname)
GROUP BY month, domainname
HAVING count(DISTINCT v.segment) > 1
