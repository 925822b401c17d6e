-- Each person's ten child welfare measures from the latest visit.
WITH measure AS (
    SELECT o.*, e.encounter_datetime, e.visit_id, e.voided AS encounter_voided
    FROM live_obs o JOIN concept c USING (concept_id) JOIN encounter e USING (encounter_id)
    WHERE NOT c.retired AND c.short_name IS NOT NULL AND o.asked IN (
        'type of visit', 'weight in kgs', 'weight category', 'height in cm', 'height category', 'muac',
        'exclusive breastfeeding', 'vitamin a', 'dewormed', 'mnp supplementation')
),
last_visit AS (SELECT visit_id FROM live_visit QUALIFY date_started = max(date_started) OVER (PARTITION BY patient_id)),
kept AS (
    SELECT person_id, asked, shown, min(obs_id) AS first_id, max(encounter_datetime) AS seen_at
    FROM measure m
    WHERE NOT encounter_voided AND encounter_datetime = (
        SELECT max(l.encounter_datetime) FROM measure l JOIN last_visit USING (visit_id)
        WHERE l.person_id = m.person_id AND l.concept_id = m.concept_id)
    GROUP BY ALL
),
cell AS (
    SELECT person_id, asked, string_agg(shown, ',' ORDER BY first_id) AS shown, max(seen_at) AS seen_at
    FROM kept GROUP BY person_id, asked
),
line AS (SELECT person_id, max(seen_at) AS seen_at, map(list(asked), list(shown)) AS cells FROM cell GROUP BY person_id)
SELECT person_id, strftime(seen_at, '%d/%m/%Y') AS encounter_date, child_number, birth_notification,
       main_name.given_name || ' ' || main_name.middle_name || ' ' || main_name.family_name AS full_name,
       if(birthdate <= DATE '2020-01-15', year(age(DATE '2020-01-15', birthdate)), NULL)::INTEGER AS age,
       gender, address3, address2, phone_number,
       cells['type of visit'] AS type_of_visit, cells['weight in kgs'] AS weight_in_kgs,
       cells['weight category'] AS weight_category, cells['height in cm'] AS height_in_cm,
       cells['height category'] AS height_category, cells['muac'] AS muac,
       cells['exclusive breastfeeding'] AS exclusive_breastfeeding, cells['vitamin a'] AS vitamin_a,
       cells['dewormed'] AS dewormed, cells['mnp supplementation'] AS mnp_supplementation
FROM line JOIN patient USING (person_id)
WHERE NOT voided AND main_name IS NOT NULL AND main_identifier IS NOT NULL
