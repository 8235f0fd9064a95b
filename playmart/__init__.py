"""A star-schema warehouse for a music streaming service, built and queried with PySpark."""

__version__ = "0.1.0"
