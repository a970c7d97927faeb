-- uses: counted_campaigns
WITH tiled AS (
    SELECT id, max(score) AS score, ntile(10) OVER (ORDER BY max(score), id)::INT AS tile
    FROM scored_universe
    WHERE id IS NOT NULL AND NOT isnan(score)
    GROUP BY id
), tiles AS (
    SELECT tile, count(DISTINCT id) AS subscribers, min(score) AS min_score, max(score) AS max_score,
           coalesce(sum(sent), 0)::BIGINT AS sent, coalesce(sum(filledform), 0)::BIGINT AS filledform
    FROM tiled LEFT JOIN counted_campaigns USING (id)
    GROUP BY tile
)
SELECT *, filledform / nullif(sent, 0) * 10000 AS lead10k,
       lead10k / nullif(sum(filledform) OVER () / nullif(sum(sent) OVER (), 0) * 10000, 0) AS lift
FROM tiles
