WITH attempts AS (
    SELECT run_at, attempt, count(*) FILTER (ok) AS succeeded, count(*) FILTER (NOT ok) AS failed,
           count(DISTINCT path) AS documents
    FROM ($poll_outcomes)
    GROUP BY ALL
)
SELECT *, CASE WHEN failed = 0 THEN 'done' WHEN attempt = 3 THEN 'gave_up' ELSE 'retry' END AS outcome
FROM attempts a
WHERE NOT EXISTS (FROM attempts e WHERE e.run_at = a.run_at AND e.attempt < a.attempt AND e.failed = 0)
