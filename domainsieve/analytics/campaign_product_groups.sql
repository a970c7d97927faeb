SELECT month,
       CASE WHEN product IN ('abc_life1', 'abc_life2') THEN 'abc_life'
            WHEN product IN ('abc_health1', 'abc_health2', 'abc_health3') THEN 'abc_health'
            ELSE 'other' END AS product_group,
       count(*) AS row_count, count(DISTINCT id) AS subscribers,
       sum(sent)::BIGINT AS sent, sum(clicked)::BIGINT AS clicked, sum(filledform)::BIGINT AS filledform
FROM campaign_facts
GROUP BY ALL
