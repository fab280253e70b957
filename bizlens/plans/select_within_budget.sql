-- Candidates ranked by chi-square against the label, the parameter budget spent top-down.
WITH RECURSIVE f AS (SELECT * FROM @propensity_feature_build@),
long AS (
    SELECT is_converted AS y, feature, level
    FROM (SELECT is_converted, CAST(legal_form_code AS VARCHAR) AS legal_form_code,
                 CAST(industry_group AS VARCHAR) AS industry_group,
                 CAST(employee_band AS VARCHAR) AS employee_band,
                 CAST(territory_id AS VARCHAR) AS territory_id,
                 CAST(is_public_sector AS VARCHAR) AS is_public_sector,
                 CAST(is_municipal AS VARCHAR) AS is_municipal,
                 CAST(is_education AS VARCHAR) AS is_education,
                 CAST(ever_refused AS VARCHAR) AS ever_refused,
                 CAST(never_contacted AS VARCHAR) AS never_contacted FROM f)
    UNPIVOT INCLUDE NULLS (level FOR feature IN (legal_form_code, industry_group, employee_band,
        territory_id, is_public_sector, is_municipal, is_education, ever_refused,
        never_contacted))
),
cells AS (SELECT feature, level, y, count(*) AS o FROM long GROUP BY 1, 2, 3),
m AS (
    SELECT *, sum(o) OVER (PARTITION BY feature, level) AS rn,
           sum(o) OVER (PARTITION BY feature, y) AS cn, sum(o) OVER (PARTITION BY feature) AS n
    FROM cells
),
chi AS (
    SELECT feature,
           count(DISTINCT level) + max(CASE WHEN level IS NULL THEN 1 ELSE 0 END) AS levels,
           count(DISTINCT y) AS label_levels, sum(o * o / (rn * cn / n)) - any_value(n) AS chi2
    FROM m GROUP BY 1
),
ranked AS (
    SELECT feature, levels, levels - 1 AS cost,
           CASE WHEN levels < 2 OR label_levels < 2 THEN 0.0 ELSE greatest(chi2, 0.0) END AS chi_square,
           CAST(row_number() OVER (ORDER BY CASE WHEN levels < 2 OR label_levels < 2 THEN 0.0
                                                 ELSE greatest(chi2, 0.0) END DESC, feature)
                AS INTEGER) AS rank
    FROM chi
),
budget AS (SELECT CAST(floor(count(*) FILTER (WHERE is_converted = 1) / 10) AS BIGINT) AS b FROM f),
walk AS (
    SELECT 0 AS rank, CAST(NULL AS VARCHAR) AS feature, b AS left_, CAST(NULL AS BOOLEAN) AS selected
    FROM budget
    UNION ALL
    SELECT r.rank, r.feature,
           CASE WHEN w.left_ >= r.cost THEN w.left_ - r.cost ELSE w.left_ END, w.left_ >= r.cost
    FROM walk w JOIN ranked r ON r.rank = w.rank + 1
)
SELECT r.feature, r.levels, r.cost, r.chi_square, r.rank, w.selected, w.left_ AS budget_left
FROM ranked r JOIN walk w ON w.rank = r.rank
