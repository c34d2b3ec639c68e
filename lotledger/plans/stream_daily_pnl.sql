-- Daily profit and loss per local date (UTC+7) over distinct transactions, as the stream converges to.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
d AS (SELECT DATE '1970-01-01' + CAST(floor((epoch(occurred_at) + 25200) / 86400) AS INTEGER) AS local_date,
             coalesce(sum(subtotal) FILTER (WHERE type = 'sale'), 0) AS revenue,
             coalesce(sum(cogs) FILTER (WHERE type = 'sale'), 0) AS cogs,
             coalesce(sum(gross_profit) FILTER (WHERE type = 'sale'), 0) AS gross_profit,
             coalesce(sum(subtotal) FILTER (WHERE type = 'expense'), 0) AS expenses,
             coalesce(sum(gross_profit) FILTER (WHERE type = 'adjustment'), 0) AS adjustments
      FROM t GROUP BY 1)
SELECT local_date, CAST(revenue AS DECIMAL(26,2)) AS revenue, CAST(cogs AS DECIMAL(26,2)) AS cogs,
       CAST(gross_profit AS DECIMAL(26,2)) AS gross_profit, CAST(expenses AS DECIMAL(26,2)) AS expenses,
       CAST(adjustments AS DECIMAL(26,2)) AS adjustments,
       CAST(gross_profit - expenses + adjustments AS DECIMAL(26,2)) AS operating_profit
FROM d
