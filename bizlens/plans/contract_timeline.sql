-- Contract history per customer and product with the gap before each contract.
WITH t AS (
    SELECT customer_id, product_key, contract_id, sales_channel, valid_from, valid_to,
           CAST(row_number() OVER w AS INTEGER) AS seq,
           max(valid_to) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered,
           max(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END)
               OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_before
    FROM contract
    WINDOW w AS (PARTITION BY customer_id, product_key ORDER BY valid_from, contract_id)
)
SELECT customer_id, product_key, seq, contract_id, sales_channel, valid_from, valid_to,
       CASE WHEN seq = 1 OR open_before = 1 THEN NULL
            ELSE CAST(valid_from - covered AS INTEGER) END AS gap_days
FROM t
