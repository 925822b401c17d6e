-- The courses of each patient's five latest visits, and the others that run on 2020-01-15.
WITH keyed AS (
    SELECT d.*, v.date_started AS visit_start,
           dense_rank() OVER (ORDER BY d.patient_id, v.date_started, d.drug_name, d.dose, d.frequency) AS treatment
    FROM prescription d
    LEFT JOIN encounter e USING (encounter_id) LEFT JOIN live_visit v ON v.visit_id = e.visit_id AND v.recency <= 5
    WHERE v.visit_id IS NOT NULL OR DATE '2020-01-15' BETWEEN d.start_date AND coalesce(d.last_day, DATE '2020-01-15')
),
beginning AS (
    SELECT DISTINCT treatment, start_date AS began FROM keyed k
    WHERE NOT EXISTS (
        SELECT 1 FROM keyed e
        WHERE e.treatment = k.treatment AND e.start_date < k.start_date
            AND coalesce(e.last_day + 1 >= k.start_date, true))
)
SELECT min(order_id) AS first_order_id, patient_id, if(visit_start IS NULL, 'other_active', 'visit') AS section,
       visit_start, drug_name, dose, frequency, began AS start_date,
       if(count(last_day) = count(*), max(last_day), NULL) AS last_day, count(*) AS order_count
FROM keyed k ASOF JOIN beginning b ON b.treatment = k.treatment AND k.start_date >= b.began
GROUP BY patient_id, visit_start, drug_name, dose, frequency, began
