-- uses: graded_values
SELECT month, risk_group, metric, count(value) AS n, min(value) AS min, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM graded_values
WHERE metric IN ('ctr_all_prod', 'cvr_all_prod', 'lead10k_all_prod', 'tps')
GROUP BY ALL
