"""Load, explore and model e-commerce sessions with Spark."""

__version__ = "0.1.0"
