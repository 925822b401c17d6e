-- Every live diagnosis with the verdicts of its group.
SELECT d.obs_id, d.person_id, d.obs_datetime, d.answer AS diagnosis,
       (SELECT arg_max(s.answer, s.turn) FROM live_obs s
        WHERE s.obs_group_id = d.obs_group_id AND s.asked = 'diagnosis certainty'
            AND s.answer IS NOT NULL) AS certainty,
       d.obs_id IN (SELECT obs_id FROM confirmed_diagnosis) AS is_confirmed,
       NOT EXISTS (SELECT 1 FROM withdrawn_group w WHERE w.obs_group_id = d.obs_group_id) AS is_active
FROM live_obs d WHERE d.answer_class = 'Diagnosis'
