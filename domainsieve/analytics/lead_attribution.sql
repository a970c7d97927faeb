-- uses: discover_segment_visits, counted_campaigns
WITH converters AS (
    SELECT month, id, sum(filledform) AS leads FROM counted_campaigns GROUP BY ALL HAVING leads > 0
), touches AS (
    SELECT *, count(*) OVER (PARTITION BY month, id) AS k
    FROM (SELECT DISTINCT month, id, domainname FROM discover_segment_visits WHERE domainname IS NOT NULL)
    JOIN converters USING (month, id)
)
SELECT month, domainname, count(*) AS converters, sum(leads)::BIGINT AS full_credit, sum(leads / k) AS split_credit,
       sum(if(k = 1, leads, 0))::BIGINT AS sole_credit
FROM touches
GROUP BY ALL
