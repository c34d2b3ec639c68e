-- Sales revenue and gross profit for each of the 7 local days ending 2024-06-30, zero-filled.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
cal AS (SELECT CAST(DATE '2024-06-24' + CAST(i AS INTEGER) AS DATE) AS date FROM range(7) r(i)),
s AS (
    SELECT DATE '1970-01-01' + CAST(floor((epoch(occurred_at) + 25200) / 86400) AS INTEGER) AS date,
           sum(subtotal) AS revenue, sum(gross_profit) AS gross_profit
    FROM t WHERE type = 'sale'
    GROUP BY 1)
SELECT cal.date, strftime(cal.date, '%d %b') AS label,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(26,2)) AS revenue,
       CAST(coalesce(s.gross_profit, 0) AS DECIMAL(26,2)) AS gross_profit
FROM cal LEFT JOIN s USING (date)
