-- The visits of non-residents in 2019 by type and category.
SELECT v.visit_type,
       nullif(count(*) FILTER (lower(p.nationality) = 'nb1'), 0) AS nb1,
       nullif(count(*) FILTER (lower(p.nationality) = 'nb2'), 0) AS nb2,
       nullif(count(*) FILTER (lower(p.nationality) = 'nb3'), 0) AS nb3
FROM live_visit v JOIN patient p ON p.person_id = v.patient_id
WHERE year(v.date_started) = 2019 AND p.nationality IS NOT NULL
GROUP BY v.visit_type
