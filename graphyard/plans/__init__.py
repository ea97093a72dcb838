"""Ready-to-run jobs over stored tables; each takes a session and the folder of the tables."""
