"""Compare audience ratings of the same films across platforms using Spark."""

__version__ = "0.1.0"
