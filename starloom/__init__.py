"""Starloom transforms a web shop's raw exports into a validated star schema using PySpark."""

__version__ = "0.1.0"
