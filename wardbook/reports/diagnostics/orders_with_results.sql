-- The radiology orders of each patient's four latest visits, with the latest summary.
SELECT o.order_id, o.patient_id, v.visit_id, o.date_created, coalesce(c.short_name, c.full_name) AS item,
       arg_max(r.value_text, r.turn) AS summary, arg_max(r.obs_datetime, r.turn) AS reported_at
FROM standing_order o
JOIN encounter e ON e.encounter_id = o.encounter_id
JOIN live_visit v ON v.visit_id = e.visit_id AND v.recency <= 4
LEFT JOIN concept c ON c.concept_id = o.concept_id
LEFT JOIN live_obs r ON r.order_id = o.order_id AND r.asked = 'summary' AND r.value_text IS NOT NULL
WHERE o.order_type = 'Radiology Order' AND o.order_action <> 'DISCONTINUE'
GROUP BY ALL
