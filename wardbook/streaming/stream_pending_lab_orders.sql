-- The status of each laboratory order, once everything has arrived.
SELECT order_id, patient_id, date_created AS ordered_at, first_result_at,
       CASE WHEN first_result_at IS NOT NULL THEN 'resulted'
            WHEN order_id IN (SELECT order_id FROM standing_order) THEN 'pending' ELSE 'cancelled' END AS status
FROM clinical_orders
LEFT JOIN (SELECT order_id, min(lastupdated) AS first_result_at FROM lab_result WHERE value <> '' GROUP BY order_id)
    USING (order_id)
WHERE NOT voided AND order_type = 'Lab Order' AND order_action <> 'DISCONTINUE'
