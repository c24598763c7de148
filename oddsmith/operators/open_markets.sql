SELECT * FROM markets WHERE deadline_date > TIMESTAMP '2026-04-26 12:00:00'
