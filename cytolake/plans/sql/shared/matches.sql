-- Each saved cohort's samples.
SELECT * FROM filter_verdicts WHERE NOT list_contains(verdicts, false)
