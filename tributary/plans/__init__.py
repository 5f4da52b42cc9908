"""End-to-end jobs.  Each takes ``(spark, base_dir)``, where ``base_dir`` is
the folder holding the monitoring tables, and returns a DataFrame."""
