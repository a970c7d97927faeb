-- uses: discover_segment_visits, domain_grading
WITH visitors AS (
    SELECT month, tile, domainname, id, max(tile) OVER (PARTITION BY month, id) AS best
    FROM (SELECT month, domainname, segment, max(lead10k_all_prod_ntile) AS tile FROM domain_grading GROUP BY ALL)
    LEFT JOIN discover_segment_visits USING (month, domainname, segment)
), tiles AS (
    SELECT month, tile, count(DISTINCT domainname) AS domains, count(DISTINCT id) AS subscribers,
           count(DISTINCT id) FILTER (tile = best) AS added
    FROM visitors
    GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT id) FROM visitors v WHERE v.month = t.month AND v.tile >= t.tile) AS reach FROM tiles t
