-- uses: rule_matches
WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY month, segment, id, domainname) AS finders
    FROM (SELECT DISTINCT month, method, text, segment, id, domainname FROM rule_matches)
    WHERE id IS NOT NULL AND domainname IS NOT NULL
)
SELECT r.month, r.method, r.text, r.segment, count(id) AS pairs, count(DISTINCT id) AS subscribers,
       count(DISTINCT domainname) AS domains, count(*) FILTER (finders = 1) AS sole_pairs
FROM (SELECT DISTINCT * FROM segment_rules) r
LEFT JOIN pairs p
    ON p.month = r.month AND p.method = r.method AND p.text = r.text AND p.segment IS NOT DISTINCT FROM r.segment
GROUP BY ALL
