-- Live observations whose text mentions a tetanus injection. Only ASCII letters change case.
SELECT o.obs_id, phrase, o.person_id, o.concept_id, o.obs_datetime, e.visit_id
FROM (SELECT *, unnest(['INJ. TD', 'INJ TD']) AS phrase FROM obs WHERE NOT voided) o
LEFT JOIN encounter e USING (encounter_id)
WHERE contains(translate(o.value_text, 'injtd', 'INJTD'), phrase)
