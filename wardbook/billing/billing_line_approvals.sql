-- The unretired lines of current orders and sales invoices, as of the 15th of a month.
WITH item AS (
    SELECT kind, document_id, body, generate_subscripts(items, 1)::INTEGER AS line_no, unnest(items) AS line
    FROM (SELECT *, json_extract(body -> (kind || '_lines'), '$[*]') AS items FROM current_document)
),
header AS (
    SELECT body ->> 'name' AS name, arg_max_null(body ->> 'external_order_id', document_id) AS order_uuid
    FROM current_document WHERE kind = 'order' GROUP BY 1
),
order_item AS (
    SELECT *, (line ->> 'qty_invoiced')::DOUBLE AS invoiced, (line ->> 'qty_to_invoice')::DOUBLE AS outstanding
    FROM item WHERE kind = 'order'
)
SELECT kind, document_id, line_no, body ->> 'name' AS document, line ->> 'display_name' AS display_name,
       CASE WHEN invoiced = 0 THEN ['ORDER', 'NON INVOICED']
            WHEN invoiced > 0 THEN ['ORDER', 'PARTIALLY_INVOICED'] ELSE ['ORDER'] END AS tags,
       false AS approved, line ->> 'external_order_id' AS order_uuid
FROM order_item WHERE invoiced = 0 OR outstanding > 0
UNION ALL
SELECT kind, document_id, line_no, body ->> 'number', line ->> 'display_name',
       ['INVOICE', if((body ->> 'state') = 'paid', 'PAID', 'NOT_PAID'),
        if(day((body ->> 'date_due')::DATE) >= 15, 'OVERDUE', 'NOT_OVERDUE')] AS tags,
       list_has_any(tags, ['PAID', 'NOT_OVERDUE']), if(h.name IS NULL, '', h.order_uuid)
FROM item LEFT JOIN header h ON h.name = (line ->> 'origin')
WHERE kind = 'invoice' AND (body ->> 'type') = 'out_invoice'
