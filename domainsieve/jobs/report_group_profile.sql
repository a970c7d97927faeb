-- uses: domain_grading
SELECT month, segment, count(*) AS count,
       avg(filledform_all_prod) AS avg_ff, min(filledform_all_prod) AS min_ff, max(filledform_all_prod) AS max_ff,
       avg(ctr_all_prod) AS avg_ctr, min(ctr_all_prod) AS min_ctr, max(ctr_all_prod) AS max_ctr,
       avg(cvr_all_prod) AS avg_cvr, min(cvr_all_prod) AS min_cvr, max(cvr_all_prod) AS max_cvr,
       avg(lead10k_all_prod) AS avg_lead10k, min(lead10k_all_prod) AS min_lead10k, max(lead10k_all_prod) AS max_lead10k,
       avg(tps) AS avg_tps, min(tps) AS min_tps, max(tps) AS max_tps
FROM domain_grading
GROUP BY ALL
