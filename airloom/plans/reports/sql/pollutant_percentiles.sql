SELECT ville_id, annee, pollutant, len(sorted) AS readings, sorted[(50 * readings + 99) // 100] AS p50,
       sorted[(90 * readings + 99) // 100] AS p90, sorted[(98 * readings + 99) // 100] AS p98, sorted[-1] AS max_value
FROM (SELECT ville_id, annee, pollutant, list(value ORDER BY value) AS sorted
      FROM ($pollutant_values) WHERE value IS NOT NULL GROUP BY ALL)
