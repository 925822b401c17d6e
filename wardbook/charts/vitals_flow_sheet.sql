-- The last vital signs of each patient's ten latest visits.
SELECT * FROM (
    SELECT v.visit_id, v.patient_id, v.date_started, o.asked, o.value_numeric, o.turn
    FROM live_obs o JOIN live_contact USING (encounter_id) JOIN live_visit v USING (visit_id) WHERE v.recency <= 10
) PIVOT (arg_max(value_numeric, turn) FOR asked IN (pulse, diastolic, systolic, temperature, rr, spo2, height, weight))
WHERE coalesce(pulse, diastolic, systolic, temperature, rr, spo2, height, weight) IS NOT NULL
