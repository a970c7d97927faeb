-- The distinct hit counts, booked under the month after their own.
SELECT DISTINCT strftime(strptime(month, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS month, domainname, session_hit_cnt
FROM domain_hits
WHERE session_hit_cnt IS NOT NULL
