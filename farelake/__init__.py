"""A taxi fare data lake with raw, silver and gold layers, built on Spark's DataFrame and streaming APIs."""

__version__ = "0.1.0"
