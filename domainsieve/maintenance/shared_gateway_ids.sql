-- uses: counted_campaigns
WITH breadth AS (
    SELECT month, id, count(DISTINCT domainname) AS domains
    FROM domain_visits
    WHERE id IS NOT NULL AND domainname IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, domains / avg(domains) OVER (PARTITION BY month) AS times_mean FROM breadth
)
SELECT month, id, domains, times_mean,
       sum(sent)::BIGINT AS sent, sum(clicked)::BIGINT AS clicked, sum(filledform)::BIGINT AS filledform
FROM compared LEFT JOIN counted_campaigns USING (month, id)
WHERE times_mean >= 10
GROUP BY ALL
