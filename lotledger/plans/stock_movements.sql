-- Quantities bought and sold per product and local day, and the net movement.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id)
SELECT product_id,
       DATE '1970-01-01' + CAST(floor((epoch(occurred_at) + 25200) / 86400) AS INTEGER) AS local_date,
       CAST(coalesce(sum(quantity) FILTER (WHERE type = 'purchase'), 0) AS DECIMAL(24,3)) AS bought,
       CAST(coalesce(sum(quantity) FILTER (WHERE type = 'sale'), 0) AS DECIMAL(24,3)) AS sold,
       CAST(coalesce(sum(quantity) FILTER (WHERE type = 'purchase'), 0)
            - coalesce(sum(quantity) FILTER (WHERE type = 'sale'), 0) AS DECIMAL(25,3)) AS net,
       count(*) AS lines
FROM t WHERE type IN ('purchase', 'sale') AND product_id IS NOT NULL
GROUP BY 1, 2
