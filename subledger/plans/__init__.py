"""Whole jobs: ``job(spark, root)`` reads the tables under ``root`` (a folder of
``<table>.parquet`` entries or a published snapshot), runs the operators with
the documented default parameters and returns the result DataFrame. Jobs that
change tables publish a new snapshot first and return the published rows."""
