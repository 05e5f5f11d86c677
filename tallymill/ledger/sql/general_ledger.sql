-- Uses: whole_ledger
FROM whole_ledger WHERE year_period >= 202508
