-- Valid expense commands as expense transactions (quantity 1, no product).
WITH c AS (SELECT DISTINCT ON (command_id) * FROM ledger_commands ORDER BY command_id),
e AS (SELECT *, coalesce(occurred_at, posted_at) AS ts FROM c
      WHERE kind = 'expense' AND amount > 0 AND amount <= 1000000000000
        AND coalesce(length(trim(description)) BETWEEN 1 AND 240, false)
        AND (occurred_at IS NULL OR epoch_us(occurred_at) - epoch_us(posted_at) <= 300000000))
SELECT command_id, trim(description) AS description, CAST(1 AS DECIMAL(14,3)) AS quantity,
       amount AS unit_price, amount AS subtotal, CAST(0 AS DECIMAL(16,2)) AS cogs,
       CAST(0 AS DECIMAL(16,2)) AS gross_profit, CAST(0 AS DECIMAL(16,2)) AS vat_amount, ts AS occurred_at,
       DATE '1970-01-01' + CAST(floor((epoch(ts) + 25200) / 86400) AS INTEGER) AS local_date
FROM e
