-- The latest vital signs of HIV program patients. arg_max passes over rows without a number.
SELECT n.patient_id, p.identifier, p.postal_code, p.city_village, p.caste, p.education,
       arg_max(o.value_numeric, o.turn) FILTER (o.asked = 'pulse' AND year(o.obs_datetime) = 2019) AS pulse,
       arg_max(o.value_numeric, o.turn) FILTER (o.asked = 'weight' AND year(o.obs_datetime) = 2019) AS weight,
       arg_max(o.value_numeric, o.turn) FILTER (o.asked = 'systolic' AND year(o.obs_datetime) = 2019) AS systolic,
       arg_max(o.value_numeric, o.turn) FILTER (o.asked = 'temperature' AND year(o.obs_datetime) = 2019) AS temperature,
       arg_max(o.value_numeric, o.turn) FILTER (o.asked = 'height') AS height_ever,
       arg_max(o.value_numeric, o.turn) FILTER (o.asked = 'temperature') AS temperature_ever
FROM (SELECT DISTINCT patient_id FROM patient_program WHERE NOT voided AND program = 'HIV Program') n
LEFT JOIN patient p ON p.person_id = n.patient_id
LEFT JOIN live_obs o ON o.person_id = n.patient_id
GROUP BY ALL
