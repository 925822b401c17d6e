-- Patients referred in and out in 2019 per diagnosis confirmed in 2019.
WITH referral AS (
    SELECT DISTINCT o.person_id, o.asked, v.visit_type
    FROM live_obs o JOIN encounter USING (encounter_id) JOIN visit v USING (visit_id)
    WHERE o.asked IN ('refer in details', 'referral form') AND year(o.obs_datetime) = 2019
)
SELECT v.visit_type, d.answer AS diagnosis,
       count(DISTINCT r.person_id) FILTER (r.asked = 'refer in details') AS refer_in,
       count(DISTINCT r.person_id) FILTER (r.asked = 'referral form') AS refer_out
FROM confirmed_diagnosis d JOIN encounter USING (encounter_id) JOIN visit v USING (visit_id)
LEFT JOIN referral r ON r.person_id = d.person_id AND r.visit_type = v.visit_type
WHERE year(d.obs_datetime) = 2019 AND v.visit_type IN ('IPD', 'OPD') AND v.patient_id IN (SELECT person_id FROM person)
GROUP BY ALL
