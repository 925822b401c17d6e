-- The live encounters entered in 2019 that hold a Vitals form, with a cell per heading.
WITH shown_once AS (
    SELECT t.encounter_id, m.heading, m.shown, min(m.obs_id) AS first_id
    FROM live_obs t JOIN descendant m ON m.head_id = t.obs_id
    WHERE t.asked = 'vitals' AND m.heading IS NOT NULL AND m.shown IS NOT NULL
    GROUP BY ALL
),
cell AS (
    SELECT encounter_id, heading, string_agg(shown, ',' ORDER BY first_id) AS joined FROM shown_once GROUP BY ALL
),
line AS (
    SELECT encounter_id, list({'heading': heading, 'value': joined} ORDER BY heading) AS cells
    FROM cell GROUP BY encounter_id
)
SELECT e.encounter_id, e.patient_id, e.encounter_datetime, coalesce(l.cells, []) AS cells
FROM encounter e LEFT JOIN line l USING (encounter_id)
WHERE NOT e.voided AND year(e.date_created) = 2019
  AND e.encounter_id IN (SELECT encounter_id FROM live_obs WHERE asked = 'vitals')
