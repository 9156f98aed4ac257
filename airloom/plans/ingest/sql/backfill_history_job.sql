SELECT entry_no, day, ville, ok, attempts, [0, 5, 15][attempts] AS waited_s,
       ok AND entry_no = max(entry_no) OVER (PARTITION BY path) AS landed, path, entries
FROM ($history_outcomes)
