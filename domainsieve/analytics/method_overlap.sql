-- uses: rule_matches
SELECT month, segment, methods, count(*) AS row_count, count(DISTINCT domainname) AS domains
FROM (
    SELECT month, segment, id, domainname, string_agg(DISTINCT matched_by, '+' ORDER BY matched_by) AS methods
    FROM rule_matches
    GROUP BY ALL
)
GROUP BY ALL
