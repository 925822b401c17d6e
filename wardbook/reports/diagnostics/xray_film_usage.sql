-- The X-ray films entered in 2019 per size, and their sum.
WITH film AS (
    SELECT ordering, film_size FROM live_obs
    JOIN (VALUES (15, $$14''X17''$$), (16, $$12''X15''$$), (17, $$10''X12''$$)) sizes(ordering, film_size)
        ON lower(film_size) = answered
    WHERE year(date_created) = 2019
)
SELECT ordering, film_size, count(*) AS films FROM film GROUP BY ALL
UNION ALL
SELECT 19, 'Total films exposed', count(*) FROM film
