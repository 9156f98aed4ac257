SELECT fact_id, nom, pays, latitude, longitude, timestamp_utc, date, heure, jour_semaine, est_weekend, mois, annee,
       aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM ($wide_facts)
