SELECT seq, est_weekend FROM (SELECT seq, $calendar_columns FROM reading_rows)
