WITH edges AS (
    SELECT *, count(*) OVER (PARTITION BY domainname) AS size
    FROM (SELECT DISTINCT id, domainname FROM domain_visits WHERE id IS NOT NULL AND domainname IS NOT NULL)
), pairs AS (
    SELECT a.domainname AS domain_a, b.domainname AS domain_b, a.size AS size_a, b.size AS size_b, count(*) AS shared
    FROM edges a JOIN edges b ON a.id = b.id AND a.domainname < b.domainname
    GROUP BY ALL
)
SELECT *, shared / (size_a + size_b - shared) AS jaccard FROM pairs WHERE shared >= 5 AND jaccard >= 0.5
