-- Distinct identifiers enrolled in the TB and HIV programs during 2019, by sex and overall.
SELECT grouping(p.gender) = 1 AS is_total, p.gender,
       count(DISTINCT p.identifier) FILTER (n.program = 'TB Program') AS tb_program,
       count(DISTINCT p.identifier) FILTER (n.program = 'HIV Program') AS hiv_program,
       count(DISTINCT p.identifier) AS total
FROM patient_program n LEFT JOIN patient p ON p.person_id = n.patient_id
WHERE NOT n.voided AND n.program IN ('TB Program', 'HIV Program')
  AND year(n.date_enrolled) <= 2019 AND coalesce(year(n.date_completed) >= 2019, true)
GROUP BY ROLLUP (p.gender)
