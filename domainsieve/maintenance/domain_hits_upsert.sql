SELECT month, domainname, session_hit_cnt, make_timestamp(epoch_us(loaded_at)) AS loaded_at,
       count(DISTINCT session_hit_cnt) OVER (PARTITION BY month, domainname) > 1 AS restated
FROM domain_hits
WHERE domainname IS NOT NULL AND session_hit_cnt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY month, domainname ORDER BY loaded_at DESC, session_hit_cnt DESC) = 1
