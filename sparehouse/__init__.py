"""PySpark jobs for parts distributors' sales and inventory analytics."""

__version__ = "0.1.0"
