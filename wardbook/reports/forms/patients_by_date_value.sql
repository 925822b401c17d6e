-- Patients whose tuberculosis treatment was completed in 2019, by an outcome template.
SELECT DISTINCT m.person_id, m.value_datetime::DATE AS completion_date, p.identifier, p.patient_name, p.gender,
       if(p.birthdate <= m.value_datetime, year(age(m.value_datetime::DATE, p.birthdate)), NULL)::INTEGER AS age
FROM form_member m
JOIN live_obs t ON t.obs_id = m.form_id AND t.asked = 'tuberculosis outcome template'
LEFT JOIN patient p ON p.person_id = m.person_id
WHERE m.asked = 'tuberculosis, treatment completion date' AND year(m.value_datetime) = 2019
