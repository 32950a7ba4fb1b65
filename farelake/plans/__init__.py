"""Batch jobs that move records between the topic and the data lake layers."""
