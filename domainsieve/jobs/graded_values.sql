-- uses: domain_grading
-- One row per graded row and numeric column.
SELECT month, domainname, session_hit_cnt, segment, risk_group, metric, value
FROM (SELECT month, domainname, session_hit_cnt, segment, risk_group, COLUMNS('_prod|^tps')::DOUBLE FROM domain_grading)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('_prod|^tps')))
