-- uses: counted_campaigns
SELECT *,
       ntile(10) OVER (ORDER BY sent NULLS FIRST, id)::INT AS sent_ntile,
       ntile(10) OVER (ORDER BY clicked NULLS FIRST, id)::INT AS clicked_ntile,
       ntile(10) OVER (ORDER BY filledform NULLS FIRST, id)::INT AS filledform_ntile
FROM (
    SELECT id, sum(sent)::BIGINT AS sent, sum(clicked)::BIGINT AS clicked, sum(filledform)::BIGINT AS filledform
    FROM counted_campaigns
    GROUP BY id
)
