-- A course begins where no earlier prescription of the same treatment reaches the day before.
WITH keyed AS (SELECT *, dense_rank() OVER (ORDER BY patient_id, drug_name, dose, frequency) AS treatment
    FROM prescription),
beginning AS (
    SELECT DISTINCT treatment, start_date AS began FROM keyed k
    WHERE NOT EXISTS (
        SELECT 1 FROM keyed e
        WHERE e.treatment = k.treatment AND e.start_date < k.start_date
            AND coalesce(e.last_day + 1 >= k.start_date, true))
)
SELECT min(order_id) AS first_order_id, patient_id, drug_name, dose, frequency, began AS start_date,
       if(count(last_day) = count(*), max(last_day), NULL) AS last_day, count(*) AS order_count
FROM keyed k ASOF JOIN beginning b ON b.treatment = k.treatment AND k.start_date >= b.began
GROUP BY patient_id, drug_name, dose, frequency, began
