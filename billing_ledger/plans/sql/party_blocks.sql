-- Billed-to and billed-by blocks of every tenant invoice whose client exists.
SELECT i.id AS invoice_id,
       list_filter([c.name, c.address,
                    array_to_string(list_filter([c.city, c.state], lambda x: x IS NOT NULL AND x <> ''), ', '),
                    c.pincode,
                    CASE WHEN c.gstin <> '' THEN 'GSTIN: ' || c.gstin END,
                    CASE WHEN c.pan <> '' THEN 'PAN: ' || c.pan END], lambda x: x IS NOT NULL AND x <> '') AS billed_to,
       list_concat([p.companyName], p.addressLines, ['GSTIN: ' || p.gstin, 'PAN: ' || p.pan]) AS billed_by
FROM invoices i JOIN practice_clients c ON c.id = i.client_id CROSS JOIN issuer_profile p
WHERE i.user_id IS NOT NULL AND i.user_id <> ''
