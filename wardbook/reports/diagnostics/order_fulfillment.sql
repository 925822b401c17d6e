-- General and drug orders of 2019, and whether an observation answers them.
SELECT o.order_id, o.patient_id, p.identifier, o.order_type, c.full_name AS item, o.date_created,
       count(r.obs_id) > 0 AS fulfilled, count(r.obs_id) AS result_count, min(r.obs_datetime) AS first_result_at
FROM standing_order o
LEFT JOIN obs r ON r.order_id = o.order_id AND NOT r.voided
LEFT JOIN concept c ON c.concept_id = o.concept_id
LEFT JOIN patient p ON p.person_id = o.patient_id
WHERE o.order_type IN ('Order', 'Drug Order') AND o.order_action <> 'DISCONTINUE' AND year(o.date_created) = 2019
GROUP BY ALL
