"""Feature engineering, topic clustering and score prediction for threaded discussions on Spark."""

__version__ = "0.1.0"
