-- uses: graded_values
SELECT * FROM graded_values WHERE metric IN ('ctr_all_prod', 'cvr_all_prod', 'lead10k_all_prod')
