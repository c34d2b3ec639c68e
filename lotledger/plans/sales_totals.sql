-- Totals of the June 2024 sales report (all zero when empty).
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
s AS (SELECT * FROM t WHERE type = 'sale' AND occurred_at >= TIMESTAMPTZ '2024-05-31 17:00:00+00'
        AND occurred_at < TIMESTAMPTZ '2024-06-30 17:00:00+00')
SELECT count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS DECIMAL(24,3)) AS quantity,
       CAST(coalesce(sum(subtotal), 0) AS DECIMAL(26,2)) AS net_sales,
       CAST(coalesce(sum(vat_amount), 0) AS DECIMAL(26,2)) AS vat,
       CAST(coalesce(sum(cogs), 0) AS DECIMAL(26,2)) AS cogs,
       CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(26,2)) AS gross_profit
FROM s
