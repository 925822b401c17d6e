-- Changes of malaria program state in 2019.
SELECT from_state, state AS to_state, count(*) AS transitions, count(DISTINCT patient_id) AS patients
FROM (
    SELECT *, lag(state) OVER (PARTITION BY patient_program_id ORDER BY start_date, entry_no) AS from_state
    FROM program_state WHERE program = 'Malaria Program' AND state IS NOT NULL AND start_date IS NOT NULL
)
WHERE from_state <> state AND year(start_date) = 2019
GROUP BY ALL
