-- uses: graded_values
SELECT month, v.metric, t.value::INT AS ntile_num, count(*) AS row_count,
       min(v.value) AS min, max(v.value) AS max, avg(v.value) AS avg, var_samp(v.value) AS var
FROM graded_values v JOIN graded_values t USING (month, domainname, session_hit_cnt)
WHERE t.metric = v.metric || '_ntile'
GROUP BY ALL
