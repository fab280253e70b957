-- Contracts, customers and mean days to end per lifecycle phase.
SELECT lifecycle_phase, count(*) AS customers, count(DISTINCT customer_id) AS distinct_customers,
       sign(avg(days_to_end)) * floor(abs(avg(days_to_end)) + 0.5) AS avg_days_to_end,
       CASE WHEN lifecycle_phase = 'open' THEN 'upsell_allowed' ELSE 'renewal_only' END
           AS permitted_action
FROM @lifecycle_phase@ GROUP BY 1
