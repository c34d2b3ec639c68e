-- Profit and loss of local day 2024-06-30 (UTC+7) over distinct transactions.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
d AS (SELECT * FROM t WHERE occurred_at >= TIMESTAMPTZ '2024-06-29 17:00:00+00'
                        AND occurred_at <  TIMESTAMPTZ '2024-06-30 17:00:00+00'),
s AS (
    SELECT coalesce(sum(subtotal) FILTER (WHERE type = 'sale'), 0) AS revenue,
           coalesce(sum(cogs) FILTER (WHERE type = 'sale'), 0) AS cogs,
           coalesce(sum(gross_profit) FILTER (WHERE type = 'sale'), 0) AS gross_profit,
           coalesce(sum(subtotal) FILTER (WHERE type = 'expense'), 0) AS expenses,
           coalesce(sum(gross_profit) FILTER (WHERE type = 'adjustment'), 0) AS adjustments
    FROM d)
SELECT CAST(revenue AS DECIMAL(26,2)) AS revenue, CAST(cogs AS DECIMAL(26,2)) AS cogs,
       CAST(gross_profit AS DECIMAL(26,2)) AS gross_profit, CAST(expenses AS DECIMAL(26,2)) AS expenses,
       CAST(adjustments AS DECIMAL(26,2)) AS adjustments,
       CAST(gross_profit - expenses + adjustments AS DECIMAL(26,2)) AS operating_profit
FROM s
