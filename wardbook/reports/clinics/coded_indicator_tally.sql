-- The observations of 2019 per return, indicator and answer.
WITH indicator AS (
    SELECT unnest(reports) AS report, ordering, question, wanted
    FROM (VALUES
        (['child_welfare'], 1, 'type of visit', '1 = new visit'),
        (['injury'], 1, 'injuries and adverse effects', 'road traffic accident'),
        (['child_welfare', 'injury'], 2, 'type of visit', '2 = re-visit'),
        (['child_welfare', 'injury'], 3, 'weight category', '2=uw'),
        (['child_welfare', 'injury'], 4, 'weight category', '4=ow'),
        (['child_welfare', 'injury'], 5, 'height category', '2=stunted'),
        (['child_welfare', 'injury'], 6, 'exclusive breastfeeding', NULL)) listed(reports, ordering, question, wanted)
)
SELECT i.report, i.ordering, o.value_coded AS answer_id, o.answer, count(*) AS observations
FROM live_obs o JOIN indicator i ON i.question = o.asked AND coalesce(i.wanted, o.answered) = o.answered
WHERE year(o.obs_datetime) = 2019
GROUP BY ALL
