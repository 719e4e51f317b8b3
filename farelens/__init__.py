"""farelens: airfare capture parsing and offer analytics on Apache Spark."""

__version__ = "0.1.0"
