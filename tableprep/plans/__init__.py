"""Jobs of each analysis; every public job is a function of (spark, data_dir)."""
