-- Top 1000 of the call list by contact recency (dormant after 365 days, as of 2024-06-30).
WITH top AS (SELECT call_rank, entity_id FROM @call_list@ WHERE call_rank <= 1000),
last AS (
    SELECT entity_id, max(activity_date) AS last_contact_date FROM crm_activity
    WHERE activity_date <= DATE '2024-06-30' GROUP BY 1
)
SELECT t.call_rank, t.entity_id, l.last_contact_date,
       CASE WHEN l.last_contact_date IS NULL THEN 'never_contacted'
            WHEN l.last_contact_date < DATE '2024-06-30' - 365 THEN 'dormant' ELSE 'active' END
           AS whitespace_class
FROM top t LEFT JOIN last l USING (entity_id)
