-- Documents removed, added or changed from staging to mart.
WITH b AS (
    SELECT DISTINCT document_id, document_type, entity_id, net_amount AS amount
    FROM ledger_line WHERE layer = 'staging'
),
a AS (
    SELECT DISTINCT document_id, document_type, entity_id, reported_amount AS amount
    FROM ledger_line WHERE layer = 'mart'
),
bs AS (SELECT document_id, count(*) AS n, min(amount) AS amt, any_value(document_type) AS t,
              any_value(entity_id) AS e, any_value(amount) AS v FROM b GROUP BY 1),
as_ AS (SELECT document_id, count(*) AS n, min(amount) AS amt, any_value(document_type) AS t,
               any_value(entity_id) AS e, any_value(amount) AS v FROM a GROUP BY 1),
j AS (
    SELECT coalesce(bs.document_id, as_.document_id) AS document_id,
           CASE WHEN as_.document_id IS NULL THEN 'removed'
                WHEN bs.document_id IS NULL THEN 'added'
                WHEN bs.n > 1 OR as_.n > 1 OR bs.t IS DISTINCT FROM as_.t
                     OR bs.e IS DISTINCT FROM as_.e OR bs.v IS DISTINCT FROM as_.v THEN 'changed'
           END AS change,
           bs.amt AS before_amount, as_.amt AS after_amount
    FROM bs FULL OUTER JOIN as_ ON bs.document_id = as_.document_id
)
SELECT * FROM j WHERE change IS NOT NULL
