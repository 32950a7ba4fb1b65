"""Predefined queries that run the jobs and reports against a lake snapshot.

Every query takes a SparkSession and ``sf_dir``, the snapshot directory, and returns a DataFrame. Queries
that write data use a fresh workspace and return the output read back from it. This allows a dry run
of a job on a copy of real data without modifying the snapshot or a live lake.
"""
