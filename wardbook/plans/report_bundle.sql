-- The visits that ended in 2019, and the latest values of HIV program patients, as two sections.
SELECT section, title, row_id, patient_id, p.identifier, p.education, visit_type, visit_status, pulse, weight, height
FROM (
    SELECT 1 AS section, 'Visit Report' AS title, visit_id AS row_id, patient_id, visit_type, visit_status
    FROM live_visit WHERE visit_type IN ('OPD', 'PHARMACY VISIT') AND year(date_stopped) = 2019
    UNION ALL BY NAME
    SELECT 2 AS section, 'Obs Canned Report' AS title, n.patient_id AS row_id, n.patient_id,
           arg_max(o.value_numeric, o.turn) FILTER (o.asked = 'pulse' AND year(o.obs_datetime) = 2019) AS pulse,
           arg_max(o.value_numeric, o.turn) FILTER (o.asked = 'weight' AND year(o.obs_datetime) = 2019) AS weight,
           arg_max(o.value_numeric, o.turn) FILTER (o.asked = 'height') AS height
    FROM patient_program n LEFT JOIN live_obs o ON o.person_id = n.patient_id
    WHERE NOT n.voided AND n.program = 'HIV Program' GROUP BY n.patient_id
) LEFT JOIN patient p ON p.person_id = patient_id
