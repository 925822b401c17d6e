-- Distinct identifiers on the outpatient and pharmacy visits that ended in 2019, by sex and visit status.
SELECT p.gender, v.visit_status, count(DISTINCT p.identifier) AS patients
FROM live_visit v LEFT JOIN patient p ON p.person_id = v.patient_id
WHERE v.visit_type IN ('OPD', 'PHARMACY VISIT') AND year(v.date_stopped) = 2019
GROUP BY ALL
