-- An example of a report file, in Spark SQL: live encounters and their patients by location and type.
SELECT place.name AS location_name,
       contact.encounter_type,
       count(*) AS encounters,
       count(DISTINCT contact.patient_id) AS patients
FROM encounter AS contact
LEFT JOIN care_location AS place ON place.location_id = contact.location_id
WHERE NOT contact.voided
  AND contact.encounter_datetime >= DATE '#startDate#'
  AND contact.encounter_datetime < DATE '#endDate#' + 1
GROUP BY place.name, contact.encounter_type;
