"""Front-desk and billing jobs for a hotel chain, on Apache Spark."""

__version__ = "0.1.0"
