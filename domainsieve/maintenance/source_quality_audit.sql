WITH all_rows AS (
    SELECT 'domain_visits' AS source, month, loaded_at, id, domainname AS name,
           to_json((id, domainname, epoch_us(visit_ts))) AS content
    FROM domain_visits
    UNION ALL
    SELECT 'host_visits', month, loaded_at, id, server_hostname, to_json((id, server_hostname)) FROM host_visits
    UNION ALL
    SELECT 'label_visits', month, loaded_at, id, domainname[1], to_json((id, domainname, label)) FROM label_visits
    UNION ALL
    SELECT 'domain_catalog', month, loaded_at, NULL, domainname, to_json([domainname]) FROM domain_catalog
    UNION ALL
    SELECT 'domain_hits', month, loaded_at, NULL, domainname, to_json((domainname, session_hit_cnt)) FROM domain_hits
    UNION ALL
    SELECT 'campaign_facts', month, loaded_at, id, NULL, to_json((id, product, campaign_type, sent, clicked, filledform))
    FROM campaign_facts
)
SELECT source, month, count(*) AS row_count,
       CASE WHEN source NOT IN ('domain_catalog', 'domain_hits') THEN count(*) - count(id) END AS null_ids,
       CASE WHEN source <> 'campaign_facts' THEN count(*) - count(nullif(name, '')) END AS missing_names,
       CASE WHEN source <> 'campaign_facts' THEN count(*) FILTER (regexp_matches(name, '[A-Z]|^ |[ .]$')) END
           AS untidy_names,
       count(*) - count(DISTINCT content) AS repeated_rows,
       count(*) FILTER (epoch_us(loaded_at) >= epoch_us(strptime(month || '05', '%Y%m%d') + INTERVAL 1 MONTH))
           AS late_rows
FROM all_rows
GROUP BY source, month
