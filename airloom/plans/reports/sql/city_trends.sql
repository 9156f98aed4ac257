WITH daily AS (SELECT *, count(*) OVER (PARTITION BY ville_id)::INT AS days FROM ($daily_particles)),
pairs AS (
    SELECT a.ville_id, a.days, if(abs(b.mean - a.mean) < 1e-9, 0, b.mean - a.mean) AS change, b.date - a.date AS apart
    FROM daily a JOIN daily b ON a.ville_id = b.ville_id AND a.date < b.date
)
SELECT ville_id, days, count(*) FILTER (change > 0) AS rising_pairs, count(*) FILTER (change < 0) AS falling_pairs,
       median(change / apart) AS slope_per_day
FROM pairs
WHERE days >= 5
GROUP BY ALL
