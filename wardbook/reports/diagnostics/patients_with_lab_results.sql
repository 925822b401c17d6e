-- The judged results of three tests on samples of 2019, with their patients.
SELECT r.result_id, r.patient_id, p.identifier, p.patient_name, p.gender,
       if(p.birthdate <= r.accession_time, year(age(r.accession_time::DATE, p.birthdate)), NULL)::INTEGER AS age,
       c.full_name AS test, r.accession_time, r.value, if(r.abnormal, 'abnormal', 'normal') AS outcome
FROM current_result r JOIN concept c USING (concept_id) LEFT JOIN patient p ON p.person_id = r.patient_id
WHERE lower(c.full_name) IN ('hiv elisa (blood)', 'albumin', 'mch') AND year(r.accession_time) = 2019
  AND r.value <> '' AND r.abnormal IS NOT NULL
