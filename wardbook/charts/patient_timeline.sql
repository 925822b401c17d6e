-- The entries of the seven standard sections.
SELECT patient_id, 'visit' AS section, visit_id AS entry_id, date_started::DATE AS entry_date, visit_type AS title
FROM live_visit WHERE recency <= 8
UNION ALL
SELECT v.patient_id, 'lab', r.result_id, r.accession_time::DATE, c.full_name
FROM current_result r JOIN live_visit v USING (visit_id) LEFT JOIN concept c USING (concept_id) WHERE v.recency <= 6
UNION ALL
SELECT visit_patient_id, 'disposition', obs_id, obs_datetime::DATE, answer
FROM live_obs JOIN live_contact USING (encounter_id) WHERE asked = 'disposition' AND recency = 1
UNION ALL
SELECT visit_patient_id, 'diagnosis', obs_id, obs_datetime::DATE, answer
FROM live_obs JOIN live_contact USING (encounter_id) WHERE asked = 'coded diagnosis'
UNION ALL
SELECT visit_patient_id, 'panel', obs_id, obs_datetime::DATE, question_name
FROM live_obs JOIN live_contact USING (encounter_id)
WHERE asked IN ('vitals', 'second vitals', 'history and examination') AND recency <= 2
UNION ALL
SELECT patient_id, 'program', patient_program_id, date_enrolled::DATE, program FROM patient_program WHERE NOT voided
UNION ALL
SELECT person_id, 'condition', place, entry.onset_date, entry.name
FROM (SELECT person_id, unnest(conditions) AS entry, generate_subscripts(conditions, 1) AS place FROM person)
