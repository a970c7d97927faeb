-- Every visit that each distinct rule matches.
WITH rules AS (SELECT DISTINCT month, method, text, segment FROM segment_rules)
SELECT r.*, v.id, CASE WHEN len(v.domainname) = 0 THEN '' ELSE v.domainname[1] END AS domainname,
       v.domainname AS domain_list, 'gws' AS matched_by
FROM rules r JOIN label_visits v ON v.month = r.month AND v.label LIKE '%' || r.text || '%'
WHERE r.method = 'gws'
UNION ALL
SELECT r.*, v.id, v.domainname, NULL, 'kw'
FROM rules r JOIN domain_visits v ON v.month = r.month AND contains(v.domainname, r.text)
WHERE r.method = 'kw' AND EXISTS (FROM domain_catalog c WHERE c.month = v.month AND c.domainname = v.domainname)
UNION ALL
SELECT r.*, v.id, v.server_hostname, NULL, 'sh'
FROM rules r JOIN host_visits v ON v.month = r.month AND v.server_hostname = r.text
WHERE r.method = 'sh'
UNION ALL
SELECT r.*, v.id, v.domainname, NULL, 'ws'
FROM rules r JOIN domain_visits v ON v.month = r.month AND v.domainname = r.text
WHERE r.method NOT IN ('gws', 'kw', 'sh')
