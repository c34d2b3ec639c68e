-- Write-downs, reversals and net of revaluation adjustments per product and local month.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
a AS (SELECT product_id, gross_profit,
             strftime(DATE '1970-01-01' + CAST(floor((epoch(occurred_at) + 25200) / 86400) AS INTEGER), '%Y-%m') AS month
      FROM t WHERE type = 'adjustment')
SELECT product_id, month,
       CAST(coalesce(sum(gross_profit) FILTER (WHERE gross_profit < 0), 0) AS DECIMAL(26,2)) AS write_downs,
       CAST(coalesce(sum(gross_profit) FILTER (WHERE gross_profit > 0), 0) AS DECIMAL(26,2)) AS reversals,
       CAST(coalesce(sum(gross_profit) FILTER (WHERE gross_profit < 0), 0)
            + coalesce(sum(gross_profit) FILTER (WHERE gross_profit > 0), 0) AS DECIMAL(26,2)) AS net,
       count(*) AS assessments
FROM a GROUP BY product_id, month
