-- uses: domain_backtest
WITH bounded AS (
    SELECT *, sent_all_prod::DOUBLE AS n, filledform_all_prod / n AS p, 1.96::DOUBLE AS z,
           (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) * 10000
               AS lead10k_lower
    FROM domain_backtest
    WHERE sent_all_prod >= filledform_all_prod
)
SELECT month, segment, row_number() OVER (PARTITION BY month, segment ORDER BY lead10k_lower DESC, domainname)::INT AS rank,
       domainname, sent_all_prod, filledform_all_prod, lead10k_all_prod, lead10k_lower
FROM bounded
QUALIFY rank <= 20
