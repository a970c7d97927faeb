-- uses: best_grades
WITH RECURSIVE hits AS MATERIALIZED (
    SELECT DISTINCT id, make_timestamp(epoch_us(visit_ts)) AS visit_ts, v.domainname, segment, risk_group
    FROM domain_visits v JOIN best_grades g
      ON g.domainname = v.domainname
     AND g.month = strftime(date_trunc('month', make_timestamp(epoch_us(visit_ts))) - INTERVAL 1 MONTH, '%Y%m')
    WHERE id IS NOT NULL AND risk_group <> '3.low'
), triggers AS (
    SELECT id, min(visit_ts) AS fired FROM hits GROUP BY id
    UNION ALL
    SELECT id, min(visit_ts) FROM triggers JOIN hits USING (id) WHERE visit_ts >= fired + INTERVAL 168 HOUR GROUP BY id
)
SELECT id, visit_ts, domainname, segment, risk_group, count(*) OVER (PARTITION BY id, fired) - 1 AS suppressed
FROM hits JOIN triggers USING (id)
WHERE visit_ts >= fired AND visit_ts < fired + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY id, fired ORDER BY visit_ts, risk_group, domainname) = 1
