-- Expenses per local month and normalised description, with the share of the month's total.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
e AS (SELECT strftime(DATE '1970-01-01' + CAST(floor((epoch(occurred_at) + 25200) / 86400) AS INTEGER), '%Y-%m') AS month,
             coalesce(lower(trim(description)), '') AS label, subtotal
      FROM t WHERE type = 'expense'),
g AS (SELECT month, label, count(*) AS expenses, CAST(sum(subtotal) AS DECIMAL(26,2)) AS amount FROM e GROUP BY 1, 2)
SELECT month, label, expenses, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY month) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM g
