-- Share of 2023 wins with an outbound contact in the 365 days before conversion.
WITH wins AS (
    SELECT entity_id, converted_on FROM @conversion_date_resolution@
    WHERE converted_on >= DATE '2023-01-01' AND converted_on < DATE '2024-01-01'
),
flag AS (
    SELECT w.entity_id, EXISTS (
        SELECT 1 FROM crm_activity a WHERE a.entity_id = w.entity_id
          AND a.activity_kind IN ('phone', 'visit', 'mail')
          AND a.activity_date >= w.converted_on - 365 AND a.activity_date < w.converted_on) AS c
    FROM wins w
)
SELECT count(*) AS wins, count(*) FILTER (WHERE c) AS wins_with_contact,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE floor((2 * 10000 * count(*) FILTER (WHERE c) + count(*)) / (2 * count(*))) / 100.0
       END AS pct_with_contact
FROM flag
