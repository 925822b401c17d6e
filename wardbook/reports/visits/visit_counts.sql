-- The visits of 2019 per type, and all but inpatients together.
WITH started AS (SELECT visit_type FROM live_visit WHERE year(date_started) = 2019)
SELECT CAST(if(visit_type = 'IPD', 9,
               coalesce(list_position(['OPD', 'Dental', 'NCD', 'Eye', 'ENT', 'Lab', 'Emergency'], visit_type) - 1, 7))
            AS INTEGER) AS display_order,
       if(visit_type = 'OPD', 'General OPD', visit_type) AS label, count(*) AS visits
FROM started GROUP BY visit_type
UNION ALL
SELECT 8, 'Total OPD', count(*) FROM started WHERE visit_type <> 'IPD'
