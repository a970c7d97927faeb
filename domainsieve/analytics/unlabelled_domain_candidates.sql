-- uses: discover_segment_visits, counted_campaigns
WITH totals AS (
    SELECT month, domainname, count(DISTINCT id) AS subscribers,
           sum(sent)::BIGINT AS sent, sum(clicked)::BIGINT AS clicked, sum(filledform)::BIGINT AS filledform
    FROM (SELECT DISTINCT month, id, domainname FROM domain_visits WHERE id IS NOT NULL AND domainname IS NOT NULL)
    ANTI JOIN discover_segment_visits USING (month, domainname)
    LEFT JOIN counted_campaigns USING (month, id)
    GROUP BY ALL
)
SELECT *, filledform / nullif(sent, 0) * 10000 AS lead10k FROM totals WHERE filledform > 0
