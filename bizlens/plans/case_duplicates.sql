-- Folded product names with two or more raw spellings.
SELECT lower(trim(product_name_at_sale, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS name_key,
       list_sort(list(DISTINCT product_name_at_sale)) AS spellings,
       count(DISTINCT product_name_at_sale) AS n_spellings, count(*) AS order_lines
FROM order_line WHERE product_name_at_sale IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT product_name_at_sale) >= 2
