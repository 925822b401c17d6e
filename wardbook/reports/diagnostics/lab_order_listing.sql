-- Haemoglobin orders of 2019 with a current result from 10 to 100.
SELECT r.result_id, o.order_id, o.date_created AS ordered_at, TRY_CAST(r.value AS DOUBLE) AS result_value,
       r.abnormal, r.referred_out, p.identifier, p.gender, p.city_village, p.education,
       e.providers, v.visit_type, v.visit_status
FROM standing_order o
JOIN concept c ON c.concept_id = o.concept_id AND lower(c.full_name) = 'haemoglobin (blood)'
JOIN current_result r ON r.order_id = o.order_id
LEFT JOIN patient p ON p.person_id = o.patient_id
LEFT JOIN encounter e ON e.encounter_id = o.encounter_id
LEFT JOIN any_visit v ON v.visit_id = e.visit_id
WHERE o.order_type = 'Lab Order' AND o.order_action <> 'DISCONTINUE' AND year(o.date_created) = 2019
  AND regexp_full_match(trim(r.value, ' '), '[0-9]+([.][0-9]+)?') AND TRY_CAST(r.value AS DOUBLE) BETWEEN 10 AND 100
