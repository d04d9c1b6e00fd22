"""Ready-made jobs of (spark, data_dir) over a folder of change tables."""
