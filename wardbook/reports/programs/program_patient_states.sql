-- Each malaria program state held in 2019, with its patient.
SELECT s.patient_program_id, s.entry_no, s.patient_id, p.identifier, p.patient_name, p.gender,
       if(p.birthdate <= s.start_date, year(age(s.start_date, p.birthdate)), NULL)::INTEGER AS age,
       s.state, s.start_date, s.end_date
FROM program_state s LEFT JOIN patient p ON p.person_id = s.patient_id
WHERE s.program = 'Malaria Program' AND year(s.start_date) <= 2019 AND coalesce(year(s.end_date) >= 2019, true)
