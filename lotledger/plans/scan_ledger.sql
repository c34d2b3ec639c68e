-- The transaction table exactly as stored (all types, no filters).
SELECT * FROM ledger_entries
