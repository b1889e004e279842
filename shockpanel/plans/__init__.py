"""The analyses.  Each module has pure DataFrame functions plus ``*_job(spark, tables_dir)`` entry points."""
