-- uses: earlier_traffic
WITH visited AS (
    SELECT month, domainname, count(*) AS visits, count(DISTINCT id) AS subscribers
    FROM domain_visits
    WHERE domainname IS NOT NULL
    GROUP BY ALL
), checked AS (
    SELECT month, domainname,
           EXISTS (FROM domain_catalog c WHERE c.month = v.month AND c.domainname = v.domainname) AS in_catalog,
           EXISTS (FROM earlier_traffic t WHERE t.month = v.month AND t.domainname = v.domainname AND session_hit_cnt > 0)
               AS has_hits,
           visits, subscribers
    FROM visited v
)
SELECT * FROM checked WHERE NOT (in_catalog AND has_hits)
