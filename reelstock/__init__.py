"""Movie catalog analytics and resumable product crawls on PySpark."""

__version__ = "0.1.0"
