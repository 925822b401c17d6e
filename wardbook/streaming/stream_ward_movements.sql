-- Ward movements per date and location, once everything has arrived.
SELECT movement_date, location_id, count(*) FILTER (kind = 'in') AS admissions,
       count(*) FILTER (kind = 'across') AS transfers, count(*) FILTER (kind = 'out') AS discharges,
       count(*) FILTER (kind = 'back') AS undone_discharges
FROM (
    SELECT moved_at::DATE AS movement_date, location_id,
           CASE WHEN is_admission THEN 'in' WHEN is_transfer THEN 'across' ELSE 'out' END AS kind
    FROM movement WHERE is_admission OR is_transfer OR is_discharge OR is_undone
    UNION ALL
    SELECT date_voided::DATE, location_id, 'back' FROM movement WHERE is_undone AND date_voided IS NOT NULL
)
GROUP BY ALL
