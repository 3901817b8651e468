"""Jobs, each a function of (spark, base_dir) over the tables stored as
``<base_dir>/<table>.parquet``. They chain sources, operators and sinks and
return the job's result DataFrame. Each SQL constant beside a job states the
same result in standard SQL over the input tables, for testing."""
