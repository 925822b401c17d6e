-- Each clinical observation with every program that its patient was enrolled in at the time.
SELECT o.obs_id, n.program, min(n.patient_program_id) AS patient_program_id, o.person_id, o.concept_id, o.obs_datetime
FROM live_obs o JOIN patient_program n ON n.patient_id = o.person_id AND NOT n.voided
WHERE o.obs_datetime BETWEEN n.date_enrolled AND coalesce(n.date_completed, o.obs_datetime)
  AND coalesce(o.asked, '') NOT IN ('registration fees', 'comments', 'patient file')
GROUP BY ALL
