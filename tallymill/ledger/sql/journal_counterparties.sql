-- Uses: named_journals
SELECT * EXCLUDE (year_period) FROM named_journals
