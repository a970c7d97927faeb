-- uses: discover_segment_visits
SELECT month, count(visitor) AS visit_rows, count(DISTINCT visitor) AS visit_ids,
       count(DISTINCT domainname) AS visit_domains, count(DISTINCT id) AS campaign_ids, sum(sent)::BIGINT AS sent,
       (SELECT count(DISTINCT id) FROM scored_universe) AS universe_ids
FROM (
    SELECT month, id AS visitor, domainname FROM discover_segment_visits
    UNION ALL BY NAME
    SELECT month, id, sent FROM campaign_facts
)
GROUP BY month
