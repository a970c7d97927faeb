WITH visits AS (
    SELECT month, 'ws' AS method, domainname AS spelling, id FROM domain_visits
    UNION ALL
    SELECT month, 'sh', server_hostname, id FROM host_visits
), listed AS (
    SELECT DISTINCT month, if(method = 'sh', 'sh', 'ws') AS method, text, segment
    FROM segment_rules
    WHERE method NOT IN ('gws', 'kw')
), sites AS (
    SELECT name, regexp_replace(regexp_replace(regexp_replace(
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        ':[0-9]+$', ''), '\.$', ''), '^(www\.)+', '') AS site
    FROM (SELECT spelling AS name FROM visits UNION SELECT text FROM listed)
), meant AS (
    SELECT DISTINCT month, method, segment, site FROM listed JOIN sites ON name = text
)
SELECT month, method, segment, site, spelling, count(*) AS visits, count(DISTINCT id) AS subscribers
FROM visits v JOIN sites ON name = spelling JOIN meant m USING (month, method, site)
WHERE NOT EXISTS (
    FROM listed l
    WHERE l.month = v.month AND l.method = v.method AND l.text = v.spelling AND l.segment IS NOT DISTINCT FROM m.segment
)
GROUP BY ALL
