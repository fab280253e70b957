-- Earliest credible conversion date per entity for family PLANNER, evidence 1995-01-01 to 2024-06-30.
WITH evidence AS (
    SELECT customer_id AS entity_id, sales_channel AS channel, contract_date AS evidence_date
    FROM contract
    WHERE product_family = 'PLANNER'
      AND ((sales_channel = 'renewals' AND contract_status = 'confirmed')
        OR (sales_channel = 'contracts' AND contract_status IS NOT NULL
            AND contract_status <> 'cancelled')
        OR (sales_channel = 'selfservice' AND contract_status = 'paid')
        OR (sales_channel = 'partner'))
      AND contract_date IS NOT NULL
      AND contract_date BETWEEN DATE '1995-01-01' AND DATE '2024-06-30'
),
resolved AS (
    SELECT entity_id, min(evidence_date) AS converted_on,
           string_agg(DISTINCT channel, ',' ORDER BY channel) AS channels,
           count(DISTINCT channel) AS channels_agreeing,
           CAST(max(evidence_date) - min(evidence_date) AS INTEGER) AS evidence_spread_days
    FROM evidence GROUP BY entity_id
)
SELECT entity_id, converted_on, channels, channels_agreeing, evidence_spread_days,
       CASE WHEN channels_agreeing = 1 THEN 'single_source'
            WHEN evidence_spread_days > 365 THEN 'REVIEW_wide_spread'
            ELSE 'consistent' END AS evidence_quality
FROM resolved
