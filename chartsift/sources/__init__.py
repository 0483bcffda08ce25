"""Data I/O: schema definitions, lexicon files, CSV, JDBC and job-managed tables."""
