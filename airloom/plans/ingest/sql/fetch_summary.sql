SELECT day, count(*) AS requests, count(*) FILTER (ok) AS succeeded, count(*) FILTER (NOT ok) AS failed,
       coalesce(sum(attempts), 0)::BIGINT AS calls, count(*) FILTER (ok AND attempts > 1) AS recovered,
       count(*) FILTER (http_status = 429) AS throttled,
       coalesce(sum(1100 + [0, 5000, 15000][attempts]), 0)::BIGINT AS wait_ms
FROM ($history_outcomes)
GROUP BY ROLLUP (day)
