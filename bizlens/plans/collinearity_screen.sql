-- Population Pearson correlation of every pair of 0/1 indicators in the feature snapshot.
WITH f AS (
    SELECT *, CASE WHEN industry_group = '84' THEN 1 ELSE 0 END AS public_admin
    FROM @propensity_feature_build@
),
long AS (
    SELECT entity_id, name, CAST(value AS DOUBLE) AS value
    FROM f UNPIVOT (value FOR name IN (is_public_sector, is_municipal, is_education,
                                       ever_refused, never_contacted, public_admin))
)
SELECT a.name AS indicator_a, b.name AS indicator_b,
       CASE WHEN stddev_pop(a.value) > 0 AND stddev_pop(b.value) > 0
            THEN covar_pop(a.value, b.value) / (stddev_pop(a.value) * stddev_pop(b.value)) END
           AS pearson_r,
       count(*) AS n
FROM long a JOIN long b ON a.entity_id = b.entity_id AND a.name < b.name
GROUP BY 1, 2
