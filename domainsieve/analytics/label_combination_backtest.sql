-- uses: counted_campaigns
WITH RECURSIVE held AS MATERIALIZED (
    SELECT *, greatest(10, count(DISTINCT id) OVER (PARTITION BY month) / 1000) AS needed
    FROM (SELECT DISTINCT month, id, label FROM label_visits WHERE id IS NOT NULL AND label IS NOT NULL)
), members AS (
    SELECT month, id, [label] AS labels FROM held QUALIFY count(*) OVER (PARTITION BY month, label) >= needed
    UNION ALL
    SELECT month, id, list_append(labels, label) FROM members JOIN held USING (month, id) WHERE label > labels[-1]
    QUALIFY count(*) OVER (PARTITION BY month, labels, label) >= needed
), funnels AS (
    SELECT month, labels, count(DISTINCT id) AS subscribers, coalesce(sum(sent), 0)::BIGINT AS sent,
           coalesce(sum(filledform), 0)::BIGINT AS filledform
    FROM members LEFT JOIN counted_campaigns USING (month, id) GROUP BY ALL
)
SELECT *, CASE WHEN filledform > 0 THEN filledform / nullif(sent, 0) * 10000 ELSE 0 END AS lead10k FROM funnels
