-- uses: best_grades
WITH earlier AS (
    SELECT strftime(strptime(month, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS month, domainname, risk_group FROM best_grades
), moves AS (
    SELECT month, coalesce(e.risk_group, 'none') AS from_group, coalesce(g.risk_group, 'none') AS to_group,
           count(*) AS domains
    FROM earlier e FULL JOIN best_grades g USING (month, domainname)
    GROUP BY ALL
)
SELECT *, domains / sum(domains) OVER (PARTITION BY month, from_group) AS share
FROM moves
WHERE month IN (SELECT month FROM earlier INTERSECT SELECT month FROM best_grades)
