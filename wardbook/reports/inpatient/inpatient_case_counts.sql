-- The clinical lines of the inpatient activity return for 2019.
WITH on_visit AS (
    SELECT o.*, e.visit_id,
           NOT o.voided AND year(o.obs_datetime) = 2019
               AND e.visit_id IN (SELECT visit_id FROM movement WHERE is_admission
                   AND year(moved_at) = 2019) AS in_ward,
           NOT EXISTS (SELECT 1 FROM withdrawn_group w WHERE w.obs_group_id = o.obs_group_id) AS is_active
    FROM any_obs o JOIN encounter e USING (encounter_id) WHERE e.visit_id IS NOT NULL
)
SELECT 4 AS line_no, 'Deliveries' AS label, count(*) AS total
FROM live_obs o JOIN person p USING (person_id)
WHERE asked = 'immediate post partum record' AND year(obs_datetime) = 2019
  AND gender = 'F' AND obs_datetime::DATE - birthdate < 17898
UNION ALL
SELECT 6, 'Emergency cases', count(*) FROM live_visit WHERE visit_type = 'Emergency' AND year(date_started) = 2019
UNION ALL
SELECT 7, 'Obstetric admissions', count(DISTINCT (person_id, visit_id)) FROM on_visit
WHERE in_ward AND is_active
  AND value_coded IN (SELECT concept_id FROM set_member WHERE set_name = 'pregnancy, childbirth & the puerperium')
UNION ALL
SELECT 8, 'Tetanus injections', count(DISTINCT (person_id, visit_id)) FROM on_visit
WHERE (asked = 'consultation note' AND contains(lower(value_text), 'inj. td'))
   OR (in_ward AND contains(lower(value_text), 'inj td'))
UNION ALL
SELECT 10, 'Surgeries', count(*) FROM live_obs WHERE asked = 'sf, date of surgery' AND year(value_datetime) = 2019
UNION ALL
SELECT 11, 'Abortions', count(DISTINCT (person_id, visit_id)) FROM on_visit
WHERE in_ward AND is_active AND answered = 'o00 abortions'
UNION ALL
SELECT 12, 'Absconded', count(*) FROM live_obs
WHERE asked = 'absconded date and time' AND 2019 IN (year(value_datetime), year(obs_datetime))
