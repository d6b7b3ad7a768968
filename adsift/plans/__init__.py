"""End-to-end jobs.  Each public job takes ``(spark, base_dir)``, reads the
tables under ``base_dir`` and returns a lazy DataFrame."""
