"""Feature engineering, demand forecasting and binary classification on Apache Spark."""

__version__ = "0.1.0"
