-- The days of the spells begun in 2019, against 364 days of every listed bed.
SELECT *, 100 * CAST(stay_days AS DOUBLE) / nullif(period_days * beds, 0) AS occupancy_rate
FROM (
    SELECT CAST(sum(stay_days) AS BIGINT) AS stay_days, (SELECT count(*) FROM listed_bed) AS beds, 364 AS period_days
    FROM bed_spell
    WHERE patient_id IN (SELECT person_id FROM person WHERE len(names) > 0 AND len(identifiers) > 0)
)
