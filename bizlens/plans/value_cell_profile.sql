-- Mean and population SD of first contract value per legal form and size band.
SELECT legal_form_code, employee_band, count(*) AS n,
       avg(CAST(contract_value AS DOUBLE)) AS mean_value,
       stddev_pop(CAST(contract_value AS DOUBLE)) AS sd_within_cell
FROM @first_contract_values@ WHERE contract_value IS NOT NULL
GROUP BY 1, 2
