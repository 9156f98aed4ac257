SELECT path, answered_at AS modified_at, entries
FROM ($history_outcomes)
WHERE ok
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY path)
