-- Intake messages refused, each at its earliest delivery, with the first rule broken.
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY intake_id
                                 ORDER BY received_at, client_id NULLS FIRST, amount_text NULLS FIRST, invoice_date_text NULLS FIRST) AS rn
    FROM invoice_intake) WHERE rn = 1),
parsed AS (
  SELECT intake_id, received_at, client_id, amount_text, invoice_date_text,
         regexp_replace(amount_text, '[\x{0020}\x{00A0}\x{202F}]', '', 'g') AS compact
  FROM first),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(compact, '-?[0-9]+([.,][0-9]{1,2})?')
              AND abs(TRY_CAST(replace(compact, ',', '.') AS DECIMAL(38,2))) < 100000000
         THEN CAST(TRY_CAST(replace(compact, ',', '.') AS DECIMAL(38,2)) AS DECIMAL(10,2)) END AS amount,
    CASE WHEN regexp_full_match(invoice_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(invoice_date_text, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(invoice_date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(invoice_date_text, '%d/%m/%Y') AS DATE)
    END AS invoice_date
  FROM parsed),
screened AS (
  SELECT *, CASE WHEN client_id IS NULL OR client_id NOT IN (SELECT client_id FROM live_clients) THEN 'client'
                 WHEN amount IS NULL THEN 'amount'
                 WHEN invoice_date IS NULL THEN 'date' END AS reason
  FROM typed)
SELECT intake_id, received_at AT TIME ZONE 'UTC' AS received_at, amount_text, invoice_date_text, reason
FROM screened WHERE reason IS NOT NULL
