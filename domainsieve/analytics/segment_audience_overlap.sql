-- uses: audiences
WITH sizes AS (
    SELECT month, segment, count(*) AS size FROM audiences GROUP BY ALL
), common AS (
    SELECT month, a.segment AS segment_a, b.segment AS segment_b, count(*) AS ids
    FROM audiences a JOIN audiences b USING (month, id)
    GROUP BY ALL
), pairs AS (
    SELECT month, a.segment AS segment_a, b.segment AS segment_b, a.size AS size_a, b.size AS size_b
    FROM sizes a JOIN sizes b USING (month)
    WHERE a.segment < b.segment
)
SELECT pairs.*, coalesce(ids, 0) AS shared, shared / (size_a + size_b - shared) AS jaccard
FROM pairs LEFT JOIN common USING (month, segment_a, segment_b)
