-- The ward census of 2019.
SELECT *, previous + admission - discharge AS total
FROM (
    SELECT
        (SELECT count(*) FROM movement a
         WHERE a.is_admission AND year(a.moved_at) < 2019 AND NOT EXISTS (
             SELECT 1 FROM movement d
             WHERE d.is_discharge AND d.patient_id = a.patient_id
               AND d.moved_at > a.moved_at AND year(d.moved_at) < 2019)) AS previous,
        (SELECT count(*) FROM movement
         WHERE (is_admission AND year(moved_at) = 2019) OR (is_undone AND year(date_voided) = 2019)) AS admission,
        (SELECT count(*) FROM live_obs
         WHERE asked = 'refer in details' AND year(obs_datetime) = 2019
           AND person_id IN (SELECT patient_id FROM movement WHERE is_admission)) AS refer_in,
        (SELECT count(*) FROM movement WHERE (is_discharge OR is_undone) AND year(moved_at) = 2019) AS discharge,
        (SELECT count(*) FROM live_obs
         WHERE asked = 'referral form' AND year(obs_datetime) = 2019
           AND person_id IN (SELECT patient_id FROM movement WHERE is_admission OR is_discharge)) AS refer_out,
        (SELECT count(*) FROM person
         WHERE dead AND year(death_date) = 2019
           AND person_id IN (SELECT patient_id FROM movement WHERE is_admission OR is_discharge)) AS death
)
