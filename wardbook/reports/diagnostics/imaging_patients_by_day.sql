-- Patients with a new standing imaging order in 2019, once per date, by day of the month.
WITH patient_day AS (
    SELECT DISTINCT order_type, patient_id, date_created::DATE AS created_on FROM standing_order
    WHERE order_type IN ('Radiology Order', 'USG Order') AND order_action = 'NEW' AND year(date_created) = 2019
)
SELECT * FROM (SELECT order_type, 'day_' || day(created_on) AS cell FROM patient_day) PIVOT (count(*) FOR cell IN (
    day_1, day_2, day_3, day_4, day_5, day_6, day_7, day_8, day_9, day_10, day_11,
    day_12, day_13, day_14, day_15, day_16, day_17, day_18, day_19, day_20, day_21, day_22,
    day_23, day_24, day_25, day_26, day_27, day_28, day_29, day_30, day_31))
