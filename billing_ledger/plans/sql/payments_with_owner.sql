-- Every payment whose invoice and client exist, with tenant, invoice number and client.
SELECT p.id AS payment_id, p.invoice_id, i.user_id, i.invoice_number, i.client_id, c.name AS client_name,
       p.amount, p.payment_date
FROM payments p JOIN invoices i ON i.id = p.invoice_id JOIN practice_clients c ON c.id = i.client_id
