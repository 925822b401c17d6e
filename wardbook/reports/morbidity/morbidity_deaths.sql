-- Dead patients per diagnosis confirmed in 2019.
SELECT v.visit_type, d.answer AS diagnosis, count(DISTINCT v.patient_id) AS dead_patients
FROM confirmed_diagnosis d
JOIN encounter e USING (encounter_id) JOIN visit v USING (visit_id) JOIN person p ON p.person_id = v.patient_id
WHERE year(d.obs_datetime) = 2019 AND v.visit_type IN ('IPD', 'OPD') AND p.dead
GROUP BY ALL
