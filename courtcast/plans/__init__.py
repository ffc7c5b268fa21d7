"""Jobs: each reads the landed tables under a data folder and returns (or
writes) one result. Every job takes ``(spark, data_dir)`` plus keyword
parameters whose defaults describe the standard daily run."""
