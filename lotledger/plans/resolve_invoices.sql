-- Stored file, type, download name and status of each purchase's recorded invoice.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
p AS (SELECT id, supplier_invoice_path AS path, supplier_invoice_filename AS fname,
             CASE WHEN starts_with(supplier_invoice_path, group_id || '/supplier-invoice.')
                  THEN group_id || '/supplier-invoice.' ELSE id || '/supplier-invoice.' END AS prefix
      FROM t WHERE type = 'purchase' AND supplier_invoice_path IS NOT NULL),
e AS (SELECT *, starts_with(path, prefix) AS starts,
             CASE WHEN starts_with(path, prefix) THEN substr(path, length(prefix) + 1) END AS ext FROM p),
c AS (SELECT *, CASE ext WHEN 'pdf' THEN 'application/pdf' WHEN 'jpg' THEN 'image/jpeg'
                         WHEN 'png' THEN 'image/png' WHEN 'webp' THEN 'image/webp' END AS content_type FROM e),
f AS (SELECT DISTINCT ON (path) path, length FROM invoice_files ORDER BY path)
SELECT c.id, c.path,
       CASE WHEN NOT c.starts THEN 'missing' WHEN c.content_type IS NULL THEN 'invalid_type'
            WHEN f.path IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       c.content_type,
       CASE WHEN c.content_type IS NOT NULL THEN
            CASE WHEN c.fname IS NULL OR c.fname = '' THEN 'faktur-pemasok-' || c.id || '.' || c.ext ELSE c.fname END
       END AS file_name,
       CASE WHEN c.starts AND c.content_type IS NOT NULL AND f.path IS NOT NULL THEN f.length END AS length
FROM c LEFT JOIN f ON f.path = c.path
