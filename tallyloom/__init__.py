"""Finance, planning, sales, services and hiring datasets, built with Spark."""

__version__ = "0.2.0"
