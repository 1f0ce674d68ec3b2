"""Banking CDC pipeline on Spark: landing, bronze, history, marts, data quality and analytics."""

__version__ = "0.1.0"
