-- uses: audiences
WITH members AS (
    SELECT *, left(month, 4)::INT * 12 + right(month, 2)::INT AS t FROM audiences
), judged AS (
    SELECT *,
           EXISTS (FROM members o WHERE o.segment = m.segment AND o.id = m.id AND o.t = m.t - 1) AS stayed,
           EXISTS (FROM members o WHERE o.segment = m.segment AND o.id = m.id AND o.t < m.t) AS known,
           EXISTS (FROM members o WHERE o.segment = m.segment AND o.id = m.id AND o.t = m.t + 1) AS will_stay
    FROM members m
), leavers AS (
    SELECT segment, t + 1 AS t, count(*) AS gone FROM judged WHERE NOT will_stay GROUP BY ALL
)
SELECT month, segment, count(*) AS audience, count(*) FILTER (stayed) AS retained,
       count(*) FILTER (NOT known) AS first_time, count(*) FILTER (known AND NOT stayed) AS returned,
       coalesce(max(gone), 0) AS lost
FROM judged LEFT JOIN leavers USING (segment, t)
GROUP BY month, segment
