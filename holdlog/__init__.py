"""Change log and reports for library holds that are ready for pickup, built on Apache Spark."""

__version__ = "0.1.0"
