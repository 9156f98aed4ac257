SELECT timestamp_utc, $calendar_columns FROM ($distinct_instants)
