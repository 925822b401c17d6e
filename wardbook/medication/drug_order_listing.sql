-- The prescriptions that run in 2019, with their patients.
SELECT d.order_id, d.patient_id, p.identifier, p.patient_name, p.gender,
       if(p.birthdate <= d.start_date, year(age(d.start_date, p.birthdate)), NULL)::INTEGER AS age,
       d.drug_name, d.dose, d.dose_units, d.route, d.frequency, d.start_date, d.last_day
FROM prescription d LEFT JOIN patient p ON p.person_id = d.patient_id
WHERE year(d.start_date) <= 2019 AND coalesce(year(d.last_day) >= 2019, true)
