-- uses: discover_segment_visits, domain_backtest, best_grades
SELECT month, segment, count(*) AS discovered, count(filledform_all_prod) AS backtested, count(risk_group) AS sized,
       count(*) FILTER (risk_group = '1.high') AS high,
       count(*) FILTER (risk_group = '2.mid') AS mid,
       count(*) FILTER (risk_group = '3.low') AS low
FROM (SELECT DISTINCT month, domainname, segment FROM discover_segment_visits)
LEFT JOIN domain_backtest USING (month, domainname, segment)
LEFT JOIN best_grades USING (month, domainname, segment)
WHERE domainname IS NOT NULL AND segment IS NOT NULL
GROUP BY ALL
