-- uses: graded_values, report_describe, report_decile_profiles
WITH metrics AS (
    FROM graded_values WHERE metric IN ('filledform_all_prod', 'ctr_all_prod', 'cvr_all_prod', 'lead10k_all_prod', 'tps')
)
SELECT month, 'describe' AS section, 'all' AS bucket, metric, statistic, value
FROM (SELECT * EXCLUDE (n), n::DOUBLE AS count FROM report_describe)
UNPIVOT INCLUDE NULLS (value FOR statistic IN (count, mean, std, min, p25, p50, p75, max))
UNION ALL
SELECT month, 'decile', ntile_num::VARCHAR, metric, statistic, value
FROM report_decile_profiles UNPIVOT INCLUDE NULLS (value FOR statistic IN (min, max, avg, var))
UNION ALL
SELECT month, 'overall', 'all', metric, statistic, value
FROM (SELECT month, metric, avg(value) AS avg, var_samp(value) AS var FROM metrics WHERE metric <> 'tps' GROUP BY ALL)
UNPIVOT INCLUDE NULLS (value FOR statistic IN (avg, var))
UNION ALL
SELECT month, 'group', risk_group, metric, statistic, value
FROM (SELECT month, risk_group, metric, avg(value) AS avg, min(value) AS min, max(value) AS max FROM metrics GROUP BY ALL)
UNPIVOT INCLUDE NULLS (value FOR statistic IN (avg, min, max))
UNION ALL
SELECT month, 'group', risk_group, 'domainname', 'count', count(*) FROM domain_grading GROUP BY ALL
