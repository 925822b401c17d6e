-- Every observation that descends from a root, found from the roots downward.
WITH RECURSIVE tree AS (
    SELECT obs_id, obs_id AS root_id, 0 AS depth, coalesce(question_name, '?') AS path, NOT voided AS effective
    FROM any_obs WHERE obs_group_id IS NULL
    UNION ALL
    SELECT o.obs_id, t.root_id, t.depth + 1, t.path || ' > ' || coalesce(o.question_name, '?'),
           t.effective AND NOT o.voided
    FROM tree t JOIN any_obs o ON o.obs_group_id = t.obs_id
)
SELECT * FROM tree
