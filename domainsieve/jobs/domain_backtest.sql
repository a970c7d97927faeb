-- uses: discover_segment_visits, counted_campaigns
WITH scoped AS (
    SELECT *, 'all' AS scope FROM counted_campaigns
    UNION ALL
    SELECT *, if(product IN ('abc_life1_free', 'abc_life2_free', 'abc_life3_free'), 'free', 'paid')
    FROM counted_campaigns
), sums AS (
    SELECT month, domainname, segment, scope,
           sum(sent)::BIGINT AS sent, sum(clicked)::BIGINT AS clicked, sum(filledform)::BIGINT AS filledform
    FROM discover_segment_visits JOIN scoped USING (month, id)
    WHERE domainname IS NOT NULL AND segment IS NOT NULL
    GROUP BY ALL
), funnels AS (
    SELECT month, domainname, segment, scope, {
        sent: sent, clicked: clicked, filledform: filledform,
        ctr: if(clicked > 0, clicked / nullif(sent, 0), 0),
        cvr: if(filledform > 0, filledform / nullif(clicked, 0), 0),
        lead10k: if(filledform > 0, filledform / nullif(sent, 0) * 10000, 0)
    } AS funnel
    FROM sums
), side_by_side AS (
    SELECT month, domainname, segment,
           any_value(funnel) FILTER (scope = 'all') AS a,
           any_value(funnel) FILTER (scope = 'paid') AS p,
           any_value(funnel) FILTER (scope = 'free') AS f
    FROM funnels
    GROUP BY ALL
)
SELECT domainname, segment,
       a.sent AS sent_all_prod, a.clicked AS clicked_all_prod, a.filledform AS filledform_all_prod,
       a.ctr AS ctr_all_prod, a.cvr AS cvr_all_prod, a.lead10k AS lead10k_all_prod,
       p.sent AS sent_paid_prod, p.clicked AS clicked_paid_prod, p.filledform AS filledform_paid_prod,
       if(p IS NULL, 0, p.ctr) AS ctr_paid_prod, if(p IS NULL, 0, p.cvr) AS cvr_paid_prod,
       if(p IS NULL, 0, p.lead10k) AS lead10k_paid_prod,
       f.sent AS sent_free_prod, f.clicked AS clicked_free_prod, f.filledform AS filledform_free_prod,
       if(f IS NULL, 0, f.ctr) AS ctr_free_prod, if(f IS NULL, 0, f.cvr) AS cvr_free_prod,
       if(f IS NULL, 0, f.lead10k) AS lead10k_free_prod,
       month
FROM side_by_side
WHERE a.filledform > 0
QUALIFY segment = min(segment) OVER (PARTITION BY month, domainname)
