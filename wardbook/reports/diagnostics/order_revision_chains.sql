-- Each original order with the chain of orders that descend from it.
WITH RECURSIVE chain AS (
    SELECT order_id AS root_order_id, patient_id, order_type, order_id, order_action, voided, 0 AS depth
    FROM clinical_orders o WHERE NOT EXISTS (SELECT 1 FROM clinical_orders p WHERE p.order_id = o.previous_order_id)
    UNION ALL
    SELECT c.root_order_id, c.patient_id, c.order_type, o.order_id, o.order_action, o.voided, c.depth + 1
    FROM chain c JOIN clinical_orders o ON o.previous_order_id = c.order_id
)
SELECT root_order_id, patient_id, order_type, count(*) AS chain_size, max(depth) AS max_depth,
       first(order_id ORDER BY depth DESC, order_id DESC) FILTER (NOT voided) AS final_order_id,
       first(order_action ORDER BY depth DESC, order_id DESC) FILTER (NOT voided) AS final_action
FROM chain GROUP BY root_order_id, patient_id, order_type
