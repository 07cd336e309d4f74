"""Extract, load, model and analyse city service requests with PySpark."""

__version__ = "0.1.0"
