-- uses: discover_segment_visits, best_grades
SELECT month, segment, id, min(risk_group) AS risk_group, count(DISTINCT domainname) AS domains, max(score) AS score
FROM best_grades JOIN discover_segment_visits USING (month, domainname, segment) LEFT JOIN scored_universe USING (id)
WHERE risk_group IN ('1.high', '2.mid') AND id IS NOT NULL
GROUP BY month, segment, id
