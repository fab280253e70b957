-- Source invoices spread over their order lines by largest remainder, in cents.
WITH inv AS (
    SELECT document_id, order_id, net_amount AS amount FROM ledger_line
    WHERE layer = 'source' AND order_id IS NOT NULL AND net_amount IS NOT NULL
),
j AS (
    SELECT i.document_id, o.order_line_id, o.net_amount AS weight, i.amount,
           CAST(abs(i.amount) * 100 AS HUGEINT) AS a, CAST(o.net_amount * 100 AS HUGEINT) AS w
    FROM inv i JOIN order_line o ON o.order_id = i.order_id AND o.net_amount IS NOT NULL
),
t AS (SELECT *, sum(w) OVER (PARTITION BY document_id) AS wt FROM j),
b AS (
    SELECT *, (a * w) // wt AS base, (a * w) % wt AS rem FROM t WHERE wt > 0
),
r AS (
    SELECT *, a - sum(base) OVER (PARTITION BY document_id) AS leftover,
           row_number() OVER (PARTITION BY document_id ORDER BY rem DESC, order_line_id) AS rk
    FROM b
)
SELECT document_id, order_line_id, weight,
       CAST(CASE WHEN amount < 0 THEN -1 ELSE 1 END
            * (base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END) / 100.0 AS DECIMAL(18, 2))
           AS allocated_amount
FROM r
