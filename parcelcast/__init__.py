"""Feature engineering and pricing-error forecasts for yearly property tax rolls, on Spark."""

__version__ = "0.1.0"
