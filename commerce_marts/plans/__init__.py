"""Queries: functions of (spark, data_dir) that read the raw tables and run the jobs."""
