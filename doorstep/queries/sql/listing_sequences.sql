SELECT * EXCLUDE (event_types) FROM session_sequences
