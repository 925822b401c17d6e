-- The non-residents admitted on a visit of 2019, by visit type and category.
SELECT v.visit_type,
       nullif(count(DISTINCT p.person_id) FILTER (lower(p.nationality) = 'nb1'), 0) AS nb1,
       nullif(count(DISTINCT p.person_id) FILTER (lower(p.nationality) = 'nb2'), 0) AS nb2,
       nullif(count(DISTINCT p.person_id) FILTER (lower(p.nationality) = 'nb3'), 0) AS nb3
FROM live_visit v
JOIN movement m ON m.visit_id = v.visit_id AND m.is_admission
JOIN patient p ON p.person_id = v.patient_id
WHERE year(v.date_started) = 2019 AND p.nationality IS NOT NULL
GROUP BY v.visit_type
