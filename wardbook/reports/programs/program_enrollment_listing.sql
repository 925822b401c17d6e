-- The HIV program enrollments that overlap 2019, with every live state.
SELECT n.patient_program_id, coalesce(s.entry_no, 0) AS entry_no, n.patient_id, n.date_enrolled, n.date_completed,
       s.state, s.start_date, s.end_date,
       s.entry_no IS NOT NULL AND s.end_date IS NULL AND row_number() OVER (
           PARTITION BY n.patient_program_id, s.end_date ORDER BY s.start_date DESC NULLS LAST, s.entry_no DESC) = 1
           AS is_current,
       p.identifier, p.gender, p.city_village, p.address3, p.education, p.primary_contact
FROM patient_program n
LEFT JOIN program_state s ON s.patient_program_id = n.patient_program_id
LEFT JOIN patient p ON p.person_id = n.patient_id
WHERE NOT n.voided AND n.program = 'HIV Program'
  AND year(n.date_enrolled) <= 2019 AND coalesce(year(n.date_completed) >= 2019, true)
