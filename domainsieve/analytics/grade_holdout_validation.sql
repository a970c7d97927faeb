-- uses: discover_segment_visits, domain_grading, counted_campaigns
WITH visitors AS (
    SELECT month, strftime(strptime(month, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS next_month, id,
           min(risk_group) AS risk_group
    FROM domain_grading JOIN discover_segment_visits USING (month, domainname, segment)
    WHERE id IS NOT NULL
    GROUP BY month, id
), totals AS (
    SELECT v.month, risk_group, count(DISTINCT v.id) AS subscribers,
           sum(sent)::BIGINT AS sent, sum(clicked)::BIGINT AS clicked, sum(filledform)::BIGINT AS filledform
    FROM visitors v LEFT JOIN counted_campaigns c ON c.id = v.id AND c.month = v.next_month
    WHERE next_month IN (SELECT month FROM campaign_facts)
    GROUP BY ALL
)
SELECT *,
       if(clicked > 0, clicked / nullif(sent, 0), 0) AS ctr,
       if(filledform > 0, filledform / nullif(clicked, 0), 0) AS cvr,
       if(filledform > 0, filledform / nullif(sent, 0) * 10000, 0) AS lead10k
FROM totals
