-- uses: domain_grading, graded_values, report_decile_profiles
WITH raised AS (
    SELECT v.*, t.value::INT + 1 AS next_tile,
           filledform_all_prod_ntile + (v.metric = 'filledform_all_prod')::INT AS ff,
           ctr_all_prod_ntile + (v.metric = 'ctr_all_prod')::INT AS ctr,
           cvr_all_prod_ntile + (v.metric = 'cvr_all_prod')::INT AS cvr,
           lead10k_all_prod_ntile + (v.metric = 'lead10k_all_prod')::INT AS leads,
           tps_ntile + (v.metric = 'tps')::INT AS traffic
    FROM graded_values v
    JOIN graded_values t USING (month, domainname, session_hit_cnt)
    JOIN domain_grading USING (month, domainname, session_hit_cnt)
    WHERE t.metric = v.metric || '_ntile'
), regraded AS (
    SELECT *, CASE WHEN ff >= 8 AND leads >= 6 AND (ctr >= 7 OR cvr >= 6 OR traffic >= 8) THEN '1.high'
                   WHEN ff >= 6 AND leads >= 6 AND (ctr >= 5 OR cvr >= 4 OR traffic >= 4) THEN '2.mid'
                   ELSE '3.low' END AS next_group
    FROM raised
)
SELECT month, domainname, session_hit_cnt, segment, risk_group, next_group, metric, next_tile, value, p.min AS needed,
       value IS NOT DISTINCT FROM p.min AS is_tied
FROM regraded JOIN report_decile_profiles p USING (month, metric)
WHERE p.ntile_num = next_tile AND next_group < risk_group
