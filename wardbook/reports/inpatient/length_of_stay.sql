-- The bed spells begun in 2019 with their patients.
SELECT s.*, p.identifier, p.patient_name, CAST(floor((DATE '2020-01-15' - p.birthdate) / 365) AS INTEGER) AS age,
       p.gender, coalesce(p.nationality, 'B') AS nationality, p.address1
FROM bed_spell s JOIN patient p ON p.person_id = s.patient_id
WHERE len(p.names) > 0 AND len(p.identifiers) > 0
