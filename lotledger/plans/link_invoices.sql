-- Purchases receiving an invoice: the latest accepted link of their order applies to every line.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
p AS (SELECT id, group_id FROM t WHERE type = 'purchase'),
ok AS (SELECT l.*, p.group_id FROM invoice_links l JOIN p ON p.id = l.transaction_id
       WHERE length(trim(l.file_name)) BETWEEN 1 AND 255
         AND l.file_path IN (p.group_id || '/supplier-invoice.pdf', p.group_id || '/supplier-invoice.jpg',
                             p.group_id || '/supplier-invoice.png', p.group_id || '/supplier-invoice.webp')),
w AS (SELECT group_id, arg_max({'link_id': link_id, 'path': file_path, 'name': trim(file_name)},
                               (requested_at, link_id)) AS win
      FROM ok GROUP BY group_id)
SELECT p.id, p.group_id, w.win.path AS invoice_path, w.win.name AS invoice_filename, w.win.link_id AS link_id
FROM p JOIN w USING (group_id)
