-- The heads of 2019 and the values below them, per pair of questions.
WITH head AS (
    SELECT obs_id, concept_id, question_name, count(*) OVER (PARTITION BY concept_id) AS heads
    FROM live_obs WHERE year(obs_datetime) = 2019
)
SELECT h.concept_id AS group_concept_id, m.concept_id AS member_concept_id, h.question_name AS group_name,
       m.question_name AS member_name, h.heads, count(DISTINCT h.obs_id) AS filled_heads,
       count(DISTINCT m.obs_id) AS observations, count(DISTINCT m.person_id) AS patients,
       count(DISTINCT m.shown) AS distinct_values
FROM head h JOIN descendant m ON m.head_id = h.obs_id
WHERE m.shown IS NOT NULL GROUP BY ALL
