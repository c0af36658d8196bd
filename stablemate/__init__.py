"""Head-to-head analytics for motor-racing teammates, on Apache Spark."""

__version__ = "0.1.0"
