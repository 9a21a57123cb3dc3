"""Patient risk modelling and monitoring on Apache Spark."""

__version__ = "0.1.0"
