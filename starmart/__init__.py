"""Starmart: a star-schema warehouse for music listening logs, built on PySpark."""

__version__ = "0.1.0"
