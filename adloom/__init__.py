"""Load, audit and analyse multi-tenant advertising data with Apache Spark."""

__version__ = "0.1.0"
