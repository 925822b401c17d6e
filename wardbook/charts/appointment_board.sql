-- All appointments as of 2020-01-15 00:00 UTC, with local times six hours ahead.
WITH booked AS (
    SELECT DISTINCT *, start_utc >= DATE '2020-01-15' AS ahead,
           if(ahead, start_utc + INTERVAL 6 HOUR, NULL) AS local_start,
               if(ahead, end_utc + INTERVAL 6 HOUR, NULL) AS local_end
    FROM appointment
)
SELECT uuid, patient_id, if(ahead, 'upcoming', 'past') AS section, status, start_utc,
       local_start::DATE AS local_date, local_start, local_end,
       strftime(local_start, '%-I:%M %p') || ' - ' || strftime(local_end, '%-I:%M %p') AS slot,
       if(ahead, coalesce(video_link, ''), NULL) AS link, ahead AND kind = 'Virtual'
           AND status = 'Scheduled' AS joinable
FROM booked
