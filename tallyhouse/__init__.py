"""PySpark jobs for table analysis, ordered-series analytics, file storage and classification."""

__version__ = "0.1.0"
