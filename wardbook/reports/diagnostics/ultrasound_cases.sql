-- The ultrasound cases of 2019 per body part, and all of them.
WITH scan AS (
    SELECT o.order_id, c.short_name, v.visit_type
    FROM standing_order o JOIN concept c USING (concept_id)
    LEFT JOIN encounter USING (encounter_id) LEFT JOIN visit v USING (visit_id)
    WHERE o.order_type = 'USG Order' AND year(o.date_created) = 2019 AND c.short_name IS NOT NULL
)
SELECT 1 AS ordering, short_name AS part, count(*) FILTER (visit_type <> 'Emergency') AS opd_ward,
       count(*) FILTER (visit_type = 'Emergency') AS emergency, count(order_id) AS total
FROM (SELECT DISTINCT short_name FROM set_member WHERE set_name = 'usg' AND short_name IS NOT NULL)
LEFT JOIN scan USING (short_name)
GROUP BY short_name
UNION ALL
SELECT 2, 'Grand Total Patient Scanned', NULL, NULL, count(*) FROM scan
