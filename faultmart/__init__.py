"""Equipment failure analytics on PySpark: builds a daily failure mart and reports from raw logs."""

__version__ = "0.1.0"
