-- The live encounters of 2019 and their patients, by location and type.
SELECT l.name AS location_name, e.encounter_type, count(*) AS encounters, count(DISTINCT e.patient_id) AS patients
FROM encounter e LEFT JOIN care_location l USING (location_id)
WHERE NOT e.voided AND year(e.encounter_datetime) = 2019
GROUP BY ALL
