SELECT seq, timestamp_utc::DATE AS day, epoch(day)::BIGINT AS start_epoch, epoch(day + 1)::BIGINT AS end_epoch
FROM reading_rows
