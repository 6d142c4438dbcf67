-- 'Month YYYY' labels of every distinct billing month, months rolling over; 'Unscheduled' otherwise.
WITH m AS (
  SELECT billing_month FROM invoices WHERE billing_month IS NOT NULL
  UNION SELECT billing_month FROM invoice_requests WHERE action = 'bill' AND billing_month IS NOT NULL
)
SELECT billing_month,
       CASE WHEN regexp_full_match(billing_month, '[0-9]{4}-[0-9]{2}')
            THEN strftime(make_date(CAST(substr(billing_month, 1, 4) AS INTEGER), 1, 1)
                          + to_months(CAST(substr(billing_month, 6, 2) AS INTEGER) - 1), '%B %Y')
            ELSE 'Unscheduled' END AS label
FROM m
