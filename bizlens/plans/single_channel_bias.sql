-- Per channel: entities whose resolved conversion date is earlier than the channel's own first date.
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
resolved AS (SELECT entity_id, min(evidence_date) AS converted_on FROM evidence GROUP BY 1),
per_channel AS (
    SELECT channel, entity_id, min(evidence_date) AS channel_first FROM evidence GROUP BY 1, 2
)
SELECT p.channel AS source_channel, count(*) AS entities,
       count(*) FILTER (WHERE r.converted_on < p.channel_first) AS dated_too_late,
       floor((2 * 10000 * count(*) FILTER (WHERE r.converted_on < p.channel_first) + count(*))
             / (2 * count(*))) / 100.0 AS pct_too_late
FROM per_channel p JOIN resolved r USING (entity_id)
GROUP BY p.channel
