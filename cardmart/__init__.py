"""A Spark data mart for the card statistics that institutions report to a regulator."""

__version__ = "0.1.0"
