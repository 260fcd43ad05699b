"""Jobs composed from the operators: manifests, reports and publishing, each runnable as ``job(spark, tables_dir)``."""
