FROM ($timed_values) UNPIVOT INCLUDE NULLS (value FOR pollutant IN (co, no, no2, o3, so2, pm2_5, pm10, nh3))
