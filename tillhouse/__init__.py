"""A dimensional warehouse for online marketplaces, built and queried with Spark."""

__version__ = "0.1.0"
