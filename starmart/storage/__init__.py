"""Shared storage utilities: paths, scratch space and atomic writes."""
