-- Live patients with an open visit: overall, by provider and by location.
WITH entry AS (
    SELECT 'all' AS list_name, '' AS list_key, visit_id FROM visit
    UNION
    SELECT 'provider', unnest(providers), visit_id FROM live_contact
    UNION
    SELECT 'location', l.name, visit_id FROM visit JOIN care_location l USING (location_id)
)
SELECT e.list_name, e.list_key, v.patient_id, p.identifier, p.patient_name,
       count(*) AS open_visits, max(v.date_started) AS latest_start
FROM entry e JOIN live_visit v USING (visit_id) JOIN patient p ON p.person_id = v.patient_id
WHERE v.date_stopped IS NULL AND NOT p.voided
GROUP BY ALL
