-- Each archived file with its first path segment and whether a purchase order owns it.
WITH g AS (SELECT DISTINCT group_id FROM ledger_entries WHERE type = 'purchase')
SELECT f.path, split_part(f.path, '/', 1) AS first_segment, g.group_id IS NOT NULL AS owned
FROM invoice_files f LEFT JOIN g ON g.group_id = split_part(f.path, '/', 1)
