-- Class balance per industry group with rare levels (under 10 positives) merged.
SELECT industry_group AS level, count(*) AS n_rows,
       count(*) FILTER (WHERE is_converted = 1) AS positives,
       floor((2 * 10000 * count(*) FILTER (WHERE is_converted = 1) + count(*)) / (2 * count(*)))
           / 100.0 AS positive_rate_pct,
       CASE WHEN industry_group IS NULL THEN '__missing__'
            WHEN count(*) FILTER (WHERE is_converted = 1) >= 10 THEN industry_group
            ELSE '__other__' END AS mapped_level
FROM @propensity_feature_build@
GROUP BY industry_group
