-- The current orders and sales invoices.
SELECT kind, document_id, fetched_at, body ->> 'name' AS document, body ->> 'partner_uuid' AS partner_uuid,
       (body ->> 'date_order')::TIMESTAMP::DATE AS document_date, NULL::VARCHAR AS state, NULL::DATE AS date_due,
       coalesce(json_array_length(body, 'order_lines'), 0)::INTEGER AS line_count
FROM current_document WHERE kind = 'order'
UNION ALL
SELECT kind, document_id, fetched_at, body ->> 'number', body ->> 'partner_uuid', (body ->> 'date')::DATE,
       body ->> 'state', (body ->> 'date_due')::DATE, coalesce(json_array_length(body, 'invoice_lines'), 0)::INTEGER
FROM current_document WHERE kind = 'invoice' AND (body ->> 'type') = 'out_invoice'
