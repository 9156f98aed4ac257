SELECT seq, jour_semaine FROM (SELECT seq, $calendar_columns FROM reading_rows)
