-- Every invoice whose client id matches a client, with the client's address and tax identifiers.
SELECT i.id AS invoice_id, i.user_id, i.invoice_number, i.client_id, c.name AS client_name, c.code AS client_code,
       c.address, c.city, c.state, c.pincode, c.gstin, c.pan
FROM invoices i JOIN practice_clients c ON c.id = i.client_id
