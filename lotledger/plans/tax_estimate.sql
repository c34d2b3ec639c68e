-- Turnover tax estimate for June 2024 to date (disabled by default, so 0), beside revenue and VAT.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
d AS (SELECT * FROM t WHERE occurred_at >= TIMESTAMPTZ '2024-05-31 17:00:00+00'
                        AND occurred_at <  TIMESTAMPTZ '2024-06-30 17:00:00+00')
SELECT CAST(coalesce(sum(subtotal) FILTER (WHERE type = 'sale'), 0) AS DECIMAL(26,2)) AS revenue,
       CAST(coalesce(sum(vat_amount) FILTER (WHERE type = 'sale'), 0) AS DECIMAL(26,2)) AS vat,
       CAST(0.005 AS DECIMAL(6,5)) AS rate,
       CAST(0 AS DECIMAL(26,2)) AS turnover_tax
FROM d
