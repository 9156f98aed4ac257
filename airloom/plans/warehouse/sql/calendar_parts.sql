SELECT seq, date, heure, mois, annee FROM (SELECT seq, $calendar_columns FROM reading_rows)
