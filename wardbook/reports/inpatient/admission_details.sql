-- Each patient's latest admission, with nights counted up to 2020-01-15 if it is open.
WITH admission AS (
    SELECT DISTINCT ON (patient_id) patient_id, visit_id, encounter_id, moved_at AS admitted_at
    FROM movement WHERE is_admission ORDER BY patient_id, moved_at DESC, encounter_id DESC
),
stay AS (
    SELECT *, (SELECT min(m.moved_at) FROM movement m
               WHERE m.visit_id = a.visit_id AND m.is_discharge AND m.moved_at > a.admitted_at) AS discharged_at
    FROM admission a
),
last_bed AS (
    SELECT DISTINCT ON (e.visit_id) e.visit_id, s.bed_id
    FROM live_contact e JOIN bed_stay s USING (encounter_id)
    ORDER BY e.visit_id, s.date_started DESC NULLS LAST, s.bed_id DESC
)
SELECT s.patient_id, s.visit_id, s.admitted_at, s.discharged_at,
       (coalesce(s.discharged_at::DATE, DATE '2020-01-15') - s.admitted_at::DATE)::INTEGER AS nights,
       e.providers AS admitted_by, b.bed_number, b.ward
FROM stay s
JOIN encounter e ON e.encounter_id = s.encounter_id
LEFT JOIN last_bed l ON l.visit_id = s.visit_id
LEFT JOIN listed_bed b ON b.bed_id = l.bed_id
