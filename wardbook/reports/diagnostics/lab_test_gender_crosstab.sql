-- Distinct identifiers per test ordered in 2019, by sex.
SELECT c.full_name AS test,
       count(DISTINCT p.identifier) FILTER (p.gender = 'F') AS female,
       count(DISTINCT p.identifier) FILTER (p.gender = 'M') AS male,
       count(DISTINCT p.identifier) FILTER (coalesce(p.gender, '') NOT IN ('F', 'M')) AS other
FROM standing_order o JOIN concept c USING (concept_id) LEFT JOIN patient p ON p.person_id = o.patient_id
WHERE o.order_type = 'Lab Order' AND o.order_action <> 'DISCONTINUE' AND year(o.date_created) = 2019
GROUP BY c.full_name
