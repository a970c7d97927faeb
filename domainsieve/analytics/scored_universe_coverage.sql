-- uses: audiences
WITH members AS (
    SELECT month, segment,
           EXISTS (FROM scored_universe u WHERE u.id = a.id) AS is_scored,
           EXISTS (FROM campaign_facts c WHERE c.id = a.id AND c.month = a.month AND sent > 0) AS is_contacted
    FROM audiences a
)
SELECT month, segment, count(*) AS audience, count(*) FILTER (is_scored) AS scored,
       count(*) FILTER (is_contacted) AS contacted, count(*) FILTER (is_scored AND NOT is_contacted) AS untapped,
       scored / audience AS scored_share
FROM members
GROUP BY month, segment
