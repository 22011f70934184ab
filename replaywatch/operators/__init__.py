"""DataFrame -> DataFrame operators over the log: records, sessions, joins, pairing."""
