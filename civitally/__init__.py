"""City traffic, air quality and business analytics as PySpark jobs."""

__version__ = "0.1.0"
