-- The admissions still open when 2020-01-15 begins, with bed and ward.
WITH earlier AS (SELECT * FROM live_contact WHERE encounter_datetime < DATE '2020-01-15'),
current_bed AS (
    SELECT DISTINCT ON (e.visit_id) e.visit_id, s.bed_id
    FROM earlier e JOIN bed_stay s USING (encounter_id)
    WHERE s.date_stopped IS NULL
    ORDER BY e.visit_id, s.date_started DESC NULLS LAST, s.bed_id DESC
)
SELECT a.encounter_id, a.visit_patient_id AS patient_id, a.visit_id, a.encounter_datetime AS admitted_at,
       b.bed_number, b.ward
FROM earlier a LEFT JOIN current_bed USING (visit_id) LEFT JOIN listed_bed b USING (bed_id)
WHERE a.encounter_type = 'ADMISSION' AND NOT EXISTS (
    SELECT 1 FROM earlier d
    WHERE d.encounter_type = 'DISCHARGE' AND d.visit_patient_id = a.visit_patient_id
      AND d.encounter_datetime > a.encounter_datetime)
