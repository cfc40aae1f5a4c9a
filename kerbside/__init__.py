"""Kerbside: bus travel times and network analytics from raw GPS, on Spark."""

__version__ = "0.1.0"
