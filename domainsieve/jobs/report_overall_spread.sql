-- uses: domain_grading
SELECT month,
       avg(filledform_all_prod) AS avg_ff, var_samp(filledform_all_prod) AS var_ff,
       avg(ctr_all_prod) AS avg_ctr, var_samp(ctr_all_prod) AS var_ctr,
       avg(cvr_all_prod) AS avg_cvr, var_samp(cvr_all_prod) AS var_cvr,
       avg(lead10k_all_prod) AS avg_lead10k, var_samp(lead10k_all_prod) AS var_lead10k
FROM domain_grading
GROUP BY ALL
