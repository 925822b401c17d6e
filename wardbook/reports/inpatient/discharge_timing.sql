-- The discharges of 2019 strictly before and strictly after 11:00.
SELECT count(*) FILTER (moved_at::TIME < TIME '11:00:00') AS before_cutoff,
       count(*) FILTER (moved_at::TIME > TIME '11:00:00') AS after_cutoff
FROM movement
WHERE (is_discharge OR is_undone) AND year(moved_at) = 2019
