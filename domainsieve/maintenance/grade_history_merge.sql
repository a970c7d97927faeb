-- uses: best_grades
WITH runs AS (
    SELECT *, left(month, 4)::INT * 12 + right(month, 2)::INT
              - row_number() OVER (PARTITION BY domainname, segment, risk_group ORDER BY month) AS run
    FROM best_grades
)
SELECT domainname, min(month) AS from_month, max(month) AS to_month, segment, risk_group, count(*)::INT AS months,
       max(month) = (SELECT max(month) FROM best_grades) AS is_current
FROM runs
GROUP BY domainname, segment, risk_group, run
