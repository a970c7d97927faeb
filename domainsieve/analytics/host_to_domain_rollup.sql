WITH tidy AS (
    SELECT name, regexp_replace(regexp_replace(
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        ':[0-9]+$', ''), '\.$', '') AS tidied
    FROM (SELECT server_hostname AS name FROM host_visits UNION SELECT domainname FROM domain_catalog)
), visits AS (
    SELECT month, id, tidied AS host FROM host_visits LEFT JOIN tidy ON name = server_hostname
), known AS (
    SELECT DISTINCT month, tidied AS suffix FROM domain_catalog JOIN tidy ON name = domainname WHERE tidied <> ''
), endings AS (
    SELECT month, host, array_to_string(parts[unnest(generate_series(1, len(parts))):], '.') AS suffix
    FROM (SELECT DISTINCT month, host, string_split(host, '.') AS parts FROM visits)
), assigned AS (
    SELECT month, host, arg_max(suffix, length(suffix)) AS domainname
    FROM endings JOIN known USING (month, suffix)
    GROUP BY ALL
)
SELECT month, domainname, count(*) AS visits, count(DISTINCT host) AS hosts, count(DISTINCT id) AS subscribers
FROM visits LEFT JOIN assigned USING (month, host)
GROUP BY ALL
