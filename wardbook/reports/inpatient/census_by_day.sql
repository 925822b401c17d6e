-- The census of each day of 2019, each day counted on its own.
WITH admission AS (
    SELECT a.moved_at,
           (SELECT min(d.moved_at) FROM movement d
            WHERE d.is_discharge AND d.patient_id = a.patient_id AND d.moved_at > a.moved_at) AS closed_at
    FROM movement a WHERE a.is_admission
)
SELECT *, previous + admission - discharge AS total
FROM (
    SELECT census_date,
           (SELECT count(*) FROM admission
            WHERE moved_at < census_date AND coalesce(closed_at >= census_date, true)) AS previous,
           (SELECT count(*) FROM movement WHERE is_admission AND moved_at::DATE = census_date)
               + (SELECT count(*) FROM movement WHERE is_undone AND date_voided::DATE = census_date) AS admission,
           (SELECT count(*) FROM movement
            WHERE (is_discharge OR is_undone) AND moved_at::DATE = census_date) AS discharge
    FROM (SELECT DATE '2019-01-01' + CAST(n AS INTEGER) AS census_date FROM range(365) days(n))
)
