timestamp_utc::DATE AS date, hour(timestamp_utc)::INT AS heure,
['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(timestamp_utc)] AS jour_semaine,
isodow(timestamp_utc) > 5 AS est_weekend, month(timestamp_utc)::INT AS mois, year(timestamp_utc)::INT AS annee
