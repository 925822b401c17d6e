-- The new standing X-ray orders of 2019 per body region, and their sum.
WITH placed AS (
    SELECT unnest(list_distinct(c.member_of)) AS parent
    FROM standing_order o JOIN concept c USING (concept_id)
    WHERE o.order_type = 'Radiology Order' AND o.order_action = 'NEW' AND year(o.date_created) = 2019
)
SELECT coalesce(list_position(
           ['chest', 'upper extremeties', 'lower extremeties', 'abdomen', 'spine', 'pns', 'skull', 'pelvis', 'kub',
            'neck', 'facial bone', 'hip joints'], lower(parent)), 13) AS ordering,
       if(lower(parent) = 'chest', 'Chest/Lungs', parent) AS region, count(*) AS cases
FROM placed WHERE lower(parent) <> 'radiology' GROUP BY ALL
UNION ALL
SELECT 14, 'Total cases', count(*) FROM placed WHERE lower(parent) <> 'radiology'
