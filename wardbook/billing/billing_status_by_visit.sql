-- Each patient's visits with their billing lines counted, as of the 15th of a month.
WITH item AS (SELECT kind, body, unnest(json_extract(body -> (kind || '_lines'), '$[*]')) AS line
    FROM current_document),
header AS (
    SELECT body ->> 'name' AS name, arg_max_null(body ->> 'external_order_id', document_id) AS order_uuid
    FROM current_document WHERE kind = 'order' GROUP BY 1
),
billed AS (
    SELECT body ->> 'partner_uuid' AS partner_uuid, line ->> 'external_order_id' AS order_uuid, false AS cleared
    FROM item WHERE kind = 'order'
        AND ((line ->> 'qty_invoiced')::DOUBLE = 0 OR (line ->> 'qty_to_invoice')::DOUBLE > 0)
    UNION ALL
    SELECT body ->> 'partner_uuid', h.order_uuid,
           coalesce((body ->> 'state') = 'paid', false) OR coalesce(day((body ->> 'date_due')::DATE) < 15, true)
    FROM item LEFT JOIN header h ON h.name = (line ->> 'origin')
    WHERE kind = 'invoice' AND (body ->> 'type') = 'out_invoice'
)
SELECT b.partner_uuid, coalesce(v.uuid, 'no-visit') AS visit_uuid, v.date_started, v.date_stopped,
       count(*) AS line_count, count(*) FILTER (NOT b.cleared) AS unapproved_lines, bool_and(b.cleared) AS approved
FROM billed b
LEFT JOIN clinical_orders o ON o.uuid = b.order_uuid
LEFT JOIN encounter e ON e.encounter_id = o.encounter_id
LEFT JOIN visit v ON v.visit_id = e.visit_id
GROUP BY ALL
