SELECT ville, pays, to_timestamp((floor(epoch(timestamp_utc) / 21600) - back) * 21600) AS window_start,
       count(*) AS readings, avg(pm2_5) AS mean_pm2_5, max(pm2_5) AS max_pm2_5
FROM ($incoming_readings), range(4) steps(back)
WHERE pm2_5 >= 0 AND isfinite(pm2_5)
GROUP BY ALL
