-- Out-of-time labels at freeze 2023-01-01 with holdout to 2024-01-01.
WITH pop AS (SELECT entity_id FROM @propensity_feature_build@),
conv AS (SELECT entity_id, converted_on FROM @conversion_date_resolution@),
lab AS (
    SELECT p.entity_id, DATE '2023-01-01' AS freeze_date, c.converted_on,
           CASE WHEN c.converted_on < DATE '2023-01-01' THEN 1 ELSE 0 END AS y_train,
           CASE WHEN c.converted_on >= DATE '2023-01-01' AND c.converted_on < DATE '2024-01-01'
                THEN 1 ELSE 0 END AS y_holdout
    FROM pop p LEFT JOIN conv c USING (entity_id)
)
SELECT *, CASE WHEN y_train = 1 THEN 'exclude_already_customer' ELSE 'scoreable' END
          AS holdout_eligibility
FROM lab
