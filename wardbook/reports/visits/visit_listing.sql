-- The outpatient and pharmacy visits that ended in 2019.
SELECT v.visit_id, v.patient_id, v.visit_type, v.date_started, v.date_stopped, v.visit_status, v.admission_status,
       p.identifier, p.patient_name, p.gender,
       if(p.birthdate <= v.date_started, year(age(v.date_started::DATE, p.birthdate)), NULL)::INTEGER AS age,
       p.address3, p.city_village, p.caste, p.patient_class, p.education, p.occupation, p.primary_contact
FROM live_visit v LEFT JOIN patient p ON p.person_id = v.patient_id
WHERE v.visit_type IN ('OPD', 'PHARMACY VISIT') AND year(v.date_stopped) = 2019
