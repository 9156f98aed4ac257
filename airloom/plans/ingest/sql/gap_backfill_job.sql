SELECT entry_no, day, ville, pays, ok, attempts, path, entries
FROM ($history_outcomes) o
WHERE ville IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND 24 > (SELECT count(DISTINCT heure) FROM ($wide_facts) f
            WHERE f.nom = o.ville AND f.pays IS NOT DISTINCT FROM o.pays AND f.date = o.day)
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY ville, pays)
