"""Ready-made jobs over a folder of raw inputs: each takes (spark, data_dir)."""
