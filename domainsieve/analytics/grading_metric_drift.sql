-- uses: traffic_sizing
WITH melted AS (
    UNPIVOT (SELECT month, filledform_all_prod::DOUBLE AS filledform_all_prod, ctr_all_prod, cvr_all_prod,
                    lead10k_all_prod, tps FROM traffic_sizing)
    ON COLUMNS(* EXCLUDE month) INTO NAME metric VALUE value
), lists AS (
    SELECT month, metric, list(value ORDER BY value) AS found FROM melted GROUP BY ALL
), compared AS (
    SELECT n.month, n.metric, o.found AS olds, n.found AS news, len(olds) AS old_n, len(news) AS new_n,
           list_sort(list_distinct([olds[(k * old_n + 9) // 10] FOR k IN range(1, 10)])) AS cuts
    FROM lists n JOIN lists o
      ON o.metric = n.metric AND strptime(o.month, '%Y%m') + INTERVAL 1 MONTH = strptime(n.month, '%Y%m')
), binned AS (
    SELECT month, metric, old_n, new_n, olds, news, len(cuts) + 1 AS bins,
           unnest(['-inf'::DOUBLE] || cuts) AS low, unnest(cuts || ['inf'::DOUBLE]) AS high
    FROM compared
), shares AS (
    SELECT *, (len([v FOR v IN olds IF v > low AND v <= high]) + 0.5)::DOUBLE / (old_n + 0.5 * bins) AS p,
              (len([v FOR v IN news IF v > low AND v <= high]) + 0.5)::DOUBLE / (new_n + 0.5 * bins) AS q
    FROM binned
), distances AS (
    SELECT month, metric,
           max(abs(len([v FOR v IN olds IF v <= x]) / old_n - len([v FOR v IN news IF v <= x]) / new_n)) AS ks
    FROM (SELECT *, unnest(olds || news) AS x FROM compared) GROUP BY ALL
)
SELECT month, metric, old_n, new_n, sum((q - p) * ln(q / p)) AS psi, ks
FROM shares JOIN distances USING (month, metric) GROUP BY ALL
