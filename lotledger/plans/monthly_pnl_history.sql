-- Profit and loss, VAT and purchases for every local month (UTC+7) with a transaction.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
m AS (SELECT *, strftime(DATE '1970-01-01' + CAST(floor((epoch(occurred_at) + 25200) / 86400) AS INTEGER), '%Y-%m') AS month FROM t),
s AS (
    SELECT month,
           coalesce(sum(subtotal) FILTER (WHERE type = 'sale'), 0) AS revenue,
           coalesce(sum(cogs) FILTER (WHERE type = 'sale'), 0) AS cogs,
           coalesce(sum(gross_profit) FILTER (WHERE type = 'sale'), 0) AS gross_profit,
           coalesce(sum(subtotal) FILTER (WHERE type = 'expense'), 0) AS expenses,
           coalesce(sum(gross_profit) FILTER (WHERE type = 'adjustment'), 0) AS adjustments,
           coalesce(sum(vat_amount) FILTER (WHERE type = 'sale'), 0) AS vat,
           coalesce(sum(subtotal) FILTER (WHERE type = 'purchase'), 0) AS purchases
    FROM m GROUP BY month)
SELECT month, CAST(revenue AS DECIMAL(26,2)) AS revenue, CAST(cogs AS DECIMAL(26,2)) AS cogs,
       CAST(gross_profit AS DECIMAL(26,2)) AS gross_profit, CAST(expenses AS DECIMAL(26,2)) AS expenses,
       CAST(adjustments AS DECIMAL(26,2)) AS adjustments,
       CAST(gross_profit - expenses + adjustments AS DECIMAL(26,2)) AS operating_profit,
       CAST(vat AS DECIMAL(26,2)) AS vat, CAST(purchases AS DECIMAL(26,2)) AS purchases
FROM s
