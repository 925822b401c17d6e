-- The status of every drug of an admitted visit, on each of its days on which some drug runs.
WITH ordered AS (
    SELECT e.visit_id, d.* FROM prescription d JOIN encounter e USING (encounter_id) WHERE d.drug_name IS NOT NULL
),
ward_day AS (
    SELECT visit_id,
           date_started::DATE
               + unnest(range(coalesce(date_stopped::DATE, DATE '2020-01-15') - date_started::DATE + 1))::INTEGER
                   AS chart_date
    FROM live_visit WHERE visit_id IN (SELECT visit_id FROM movement WHERE is_admission)
),
judged AS (
    SELECT visit_id, chart_date, drug_name, date_stopped,
           chart_date BETWEEN start_date AND coalesce(last_day, chart_date) AS runs,
           runs AND CASE WHEN frequency IN ('Monday, Wednesday, Friday', 'Tuesday,Saturday', 'Sunday')
                         THEN contains(frequency, dayname(chart_date)) ELSE true END AS applies
    FROM ward_day JOIN ordered USING (visit_id)
)
SELECT visit_id, chart_date, drug_name,
       CASE WHEN NOT bool_or(applies) THEN 'inactive'
            WHEN bool_and(date_stopped IS NOT DISTINCT FROM chart_date) FILTER (applies) THEN 'stopped'
            ELSE 'active' END AS status
FROM (SELECT * FROM judged QUALIFY bool_or(runs) OVER (PARTITION BY visit_id, chart_date))
GROUP BY visit_id, chart_date, drug_name
