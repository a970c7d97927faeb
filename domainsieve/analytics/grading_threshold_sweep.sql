-- uses: discover_segment_visits, domain_grading, counted_campaigns
WITH months AS (
    SELECT DISTINCT month, strftime(strptime(month, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS next_month FROM domain_grading
), settings AS (
    SELECT *, unnest([4, 5, 6, 7, 8]) AS min_lead_tile
    FROM (SELECT *, unnest([6, 7, 8, 9, 10]) AS min_ff_tile FROM months)
    WHERE next_month IN (SELECT month FROM campaign_facts)
), selected AS (
    SELECT settings.*, domainname, segment
    FROM domain_grading JOIN settings USING (month)
    WHERE filledform_all_prod_ntile >= min_ff_tile AND lead10k_all_prod_ntile >= min_lead_tile
      AND (ctr_all_prod_ntile >= 7 OR cvr_all_prod_ntile >= 6 OR tps_ntile >= 8)
), reached AS (
    SELECT DISTINCT month, next_month, min_ff_tile, min_lead_tile, id
    FROM selected JOIN discover_segment_visits USING (month, domainname, segment)
)
SELECT month, min_ff_tile, min_lead_tile, count(DISTINCT domainname) AS domains, count(DISTINCT id) AS subscribers,
       coalesce(sum(sent), 0)::BIGINT AS next_sent, coalesce(sum(filledform), 0)::BIGINT AS next_filledform
FROM (
    FROM settings
    UNION ALL BY NAME
    FROM selected
    UNION ALL BY NAME
    SELECT r.*, sent, filledform FROM reached r LEFT JOIN counted_campaigns c ON c.id = r.id AND c.month = r.next_month
)
GROUP BY ALL
