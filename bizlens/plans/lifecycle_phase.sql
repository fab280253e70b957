-- Lifecycle phase of active, dated contracts at 2024-06-30 (retention 90, quiet 180).
SELECT contract_id, customer_id, product_key,
       CAST(valid_to - DATE '2024-06-30' AS INTEGER) AS days_to_end,
       CASE WHEN valid_to - DATE '2024-06-30' < 0 THEN 'post_contract'
            WHEN valid_to - DATE '2024-06-30' <= 90 THEN 'retention'
            WHEN valid_to - DATE '2024-06-30' <= 180 THEN 'quiet' ELSE 'open' END AS lifecycle_phase
FROM contract WHERE contract_status = 'active' AND valid_to IS NOT NULL
