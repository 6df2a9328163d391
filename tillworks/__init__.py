"""PySpark jobs for e-commerce retail and clickstream analytics."""

__version__ = "0.1.0"
