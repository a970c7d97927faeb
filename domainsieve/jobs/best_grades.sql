-- uses: domain_grading
SELECT month, domainname, segment, min(risk_group) AS risk_group FROM domain_grading GROUP BY ALL
