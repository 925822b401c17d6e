-- Live enrollments that lack their number or hold an attribute excluded from their program.
SELECT n.patient_program_id, r.attribute_name, r.finding, n.patient_id, n.program
FROM patient_program n
JOIN (VALUES ('ID_Number', 'missing', NULL), ('Co-morbidites', 'excluded', 'HIV Program'),
             ('Doctor', 'excluded', 'TB Program')) r(attribute_name, finding, program)
    ON n.program = coalesce(r.program, n.program)
WHERE NOT n.voided AND (r.finding = 'excluded') = coalesce(
    trim([a.value FOR a IN n.attributes IF a.name = r.attribute_name AND NOT a.voided][-1], ' ') <> '', false)
