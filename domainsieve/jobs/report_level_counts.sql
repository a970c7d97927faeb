-- uses: domain_grading
SELECT month, 'risk_group' AS dimension, risk_group AS level, count(*) AS row_count FROM domain_grading GROUP BY ALL
UNION ALL
SELECT month, 'segment', segment, count(*) FROM domain_grading GROUP BY ALL
