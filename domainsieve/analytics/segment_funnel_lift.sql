-- uses: audiences, counted_campaigns
WITH segments AS (
    SELECT month, segment, count(DISTINCT id) AS subscribers,
           sum(sent)::BIGINT AS sent, sum(clicked)::BIGINT AS clicked, sum(filledform)::BIGINT AS filledform
    FROM audiences LEFT JOIN counted_campaigns USING (month, id)
    GROUP BY ALL
), everyone AS (
    SELECT month, if(sum(filledform) > 0, sum(filledform) / nullif(sum(sent), 0) * 10000, 0) AS baseline
    FROM counted_campaigns
    GROUP BY month
)
SELECT segments.*,
       if(clicked > 0, clicked / nullif(sent, 0), 0) AS ctr,
       if(filledform > 0, filledform / nullif(clicked, 0), 0) AS cvr,
       if(filledform > 0, filledform / nullif(sent, 0) * 10000, 0) AS lead10k,
       lead10k / nullif(baseline, 0) AS lift
FROM segments LEFT JOIN everyone USING (month)
