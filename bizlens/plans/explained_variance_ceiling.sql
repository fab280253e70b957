-- Size-weighted variance of cell means over total variance of first contract value.
WITH v AS (SELECT legal_form_code, employee_band, CAST(contract_value AS DOUBLE) AS x
           FROM @first_contract_values@ WHERE contract_value IS NOT NULL),
g AS (SELECT avg(x) AS gm, count(*) AS n FROM v),
c AS (SELECT count(*) AS nc, avg(x) AS m FROM v GROUP BY legal_form_code, employee_band)
SELECT g.n, (SELECT count(*) FROM c) AS n_cells,
       CASE WHEN (SELECT sum((x - g.gm) * (x - g.gm)) FROM v) > 0
            THEN (SELECT sum(nc * (m - g.gm) * (m - g.gm)) FROM c)
                 / (SELECT sum((x - g.gm) * (x - g.gm)) FROM v) END AS ceiling
FROM g
