"""Column expressions. Malformed input yields null, regardless of the session's ANSI mode or time zone."""
