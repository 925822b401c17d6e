-- Patients advised to be admitted in 2019, paired by identifier with those who held a bed.
WITH known AS (
    SELECT person_id AS patient_id, identifier, main_name,
           CAST(round((DATE '2020-01-15' - birthdate) / 365.25) AS INTEGER) AS age,
           CASE WHEN gender = 'F' THEN 'Female' ELSE 'Male' END AS gender
    FROM patient WHERE main_name IS NOT NULL AND identifier IS NOT NULL
),
advised AS (
    SELECT k.identifier, k.age, k.gender, k.main_name.given_name || coalesce(k.main_name.family_name, '') AS name,
           note.value_text AS notes, author.provider
    FROM live_obs advice
    JOIN live_obs note ON note.obs_group_id = advice.obs_group_id AND note.asked = 'disposition note'
    JOIN encounter e ON e.encounter_id = advice.encounter_id
    JOIN live_visit v ON v.visit_id = e.visit_id
    JOIN known k ON k.patient_id = v.patient_id
    LEFT JOIN (SELECT encounter_id, unnest(providers) AS provider FROM encounter) author
        ON author.encounter_id = note.encounter_id
    WHERE advice.answered = 'admit patient' AND year(advice.date_created) = 2019
),
in_bed AS (
    SELECT k.identifier, k.age, k.gender, k.main_name.given_name || ' ' || k.main_name.family_name AS name,
           b.bed_number, b.ward
    FROM encounter e
    JOIN live_visit v ON v.visit_id = e.visit_id
    JOIN known k ON k.patient_id = v.patient_id
    LEFT JOIN bed_stay s ON s.encounter_id = e.encounter_id
    LEFT JOIN listed_bed b ON b.bed_id = s.bed_id
    WHERE e.encounter_id IN (
            SELECT max(encounter_id) FROM encounter
            WHERE encounter_type IN ('ADMISSION', 'TRANSFER') AND year(encounter_datetime) = 2019 GROUP BY patient_id)
      AND year(v.date_started) = 2019 AND list_contains([a.value FOR a IN v.attributes IF NOT a.voided], 'Admitted')
)
SELECT DISTINCT identifier, coalesce(a.age, b.age) AS age, coalesce(a.name, b.name) AS name,
       coalesce(a.gender, b.gender) AS gender, a.notes, b.bed_number, b.ward, a.provider AS disposition_by
FROM advised a FULL JOIN in_bed b USING (identifier)
