-- Which family customers start first, for everyone and for the post-launch cohort.
WITH starts AS (
    SELECT customer_id, product_family, min(valid_from) AS start FROM contract GROUP BY 1, 2
),
firsts AS (SELECT customer_id, min(start) AS first_start FROM starts GROUP BY 1),
cohorts AS (
    SELECT customer_id, 'all' AS cohort FROM firsts
    UNION ALL
    SELECT customer_id, 'post_launch' FROM firsts
    WHERE first_start > (SELECT max(launch_date) FROM catalogue_item)
)
SELECT k.cohort, a.product_family AS family_a, b.product_family AS family_b,
       count(*) AS customers,
       count(*) FILTER (WHERE a.start < b.start) AS a_first,
       count(*) FILTER (WHERE b.start < a.start) AS b_first,
       count(*) FILTER (WHERE a.start = b.start) AS same_day
FROM cohorts k
JOIN starts a ON a.customer_id = k.customer_id
JOIN starts b ON b.customer_id = k.customer_id AND a.product_family < b.product_family
GROUP BY 1, 2, 3
