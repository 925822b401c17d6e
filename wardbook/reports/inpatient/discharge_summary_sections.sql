-- The lines of the standard layout for every admitted visit.
WITH stay AS (SELECT DISTINCT visit_id, patient_id FROM movement WHERE is_admission),
detail AS (
    SELECT s.visit_id,
           unnest(['caste', 'class', 'education', 'occupation', 'address1', 'address2', 'city_village',
                   'county_district']) AS item,
           unnest([caste, patient_class, education, occupation, address1, address2, city_village,
                   county_district]) AS value
    FROM stay s JOIN patient p ON p.person_id = s.patient_id
),
question AS (
    SELECT section, display_order, unnest(items) AS item
    FROM (VALUES ('at_admission', 2, ['Weight']),
                 ('at_discharge', 3, ['Weight']),
                 ('notes', 5, ['History and Examination Notes', 'Discharge Summary', 'Lab Investigation Notes',
                               'Radiology Notes', 'Other Notes']),
                 ('advice', 8, ['Additional Advice on Discharge', 'Follow up Date',
                                'Discharge Summary, Plan for follow up'])) layout(section, display_order, items)
)
SELECT visit_id, 'patient' AS section, 0 AS display_order, item, value, NULL::TIMESTAMP AS recorded_at
FROM detail WHERE value IS NOT NULL
UNION ALL
SELECT s.visit_id, q.section, q.display_order, q.item, o.shown, o.obs_datetime
FROM stay s
JOIN live_contact e USING (visit_id)
JOIN live_obs o ON o.encounter_id = e.encounter_id AND o.shown IS NOT NULL
JOIN question q ON lower(q.item) = o.asked
QUALIFY row_number() OVER (
    PARTITION BY s.visit_id, q.section, q.item ORDER BY if(q.section = 'at_admission', o.turn, -o.turn)) = 1
