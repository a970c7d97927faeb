-- uses: audiences
SELECT month, segment, ['both', 'product', 'campaign_type', 'total'][grouping(product, campaign_type) + 1] AS level,
       product, campaign_type, count(DISTINCT id) AS subscribers,
       sum(sent)::BIGINT AS sent, sum(clicked)::BIGINT AS clicked, sum(filledform)::BIGINT AS filledform
FROM audiences JOIN campaign_facts USING (month, id)
GROUP BY month, segment, CUBE (product, campaign_type)
