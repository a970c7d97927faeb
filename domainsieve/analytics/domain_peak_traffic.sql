WITH hourly AS (
    SELECT month, domainname, date_trunc('hour', make_timestamp(epoch_us(visit_ts))) AS hour, count(*) AS n
    FROM (SELECT DISTINCT month, id, domainname, visit_ts FROM domain_visits)
    WHERE domainname IS NOT NULL AND visit_ts IS NOT NULL
    GROUP BY ALL
)
SELECT month, domainname, sum(n)::BIGINT AS visits, count(*) AS active_hours,
       first(hour ORDER BY n DESC, hour) AS peak_hour, max(n) AS peak_visits, max(n) * 360 / sum(n) AS peak_factor
FROM hourly
GROUP BY ALL
