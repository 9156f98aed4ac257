SELECT entry_no, day, ville, attempts, http_status, ok, cause, body, error_text FROM ($history_outcomes)
