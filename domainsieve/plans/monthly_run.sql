-- uses: domain_grading
-- The export of a run on 15 March 2025.
SELECT * EXCLUDE (session_hit_cnt) FROM domain_grading WHERE month = '202502'
