"""Batch jobs, each a DataFrame transformation plus a (spark, data_dir) entry point."""
