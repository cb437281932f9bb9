"""Air-quality features, forecasts and reports for many cities, on Apache Spark."""

__version__ = "0.1.0"
