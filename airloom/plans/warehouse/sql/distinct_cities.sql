SELECT DISTINCT ville, pays, latitude, longitude FROM reading_rows
