-- The prescriptions from the set of other drugs that run on 2020-01-15.
SELECT order_id, patient_id, drug_name, dose, dose_units, frequency, start_date, last_day
FROM prescription JOIN set_member USING (concept_id)
WHERE set_name = 'all other drugs' AND DATE '2020-01-15' BETWEEN start_date AND coalesce(last_day, DATE '2020-01-15')
