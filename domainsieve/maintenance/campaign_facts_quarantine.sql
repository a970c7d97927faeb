SELECT month,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN campaign_type IS NULL THEN 'no_type'
            WHEN sent + clicked + filledform IS NULL THEN 'null_measure'
            WHEN sent < 0 OR clicked < 0 OR filledform < 0 THEN 'negative'
            WHEN clicked > sent THEN 'clicks_over_sent'
            WHEN filledform > clicked THEN 'forms_over_clicks'
            ELSE 'ok' END AS status,
       count(*) AS row_count,
       sum(sent)::BIGINT AS sent, sum(clicked)::BIGINT AS clicked, sum(filledform)::BIGINT AS filledform
FROM campaign_facts
GROUP BY 1, 2
