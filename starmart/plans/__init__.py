"""Batch jobs for loading staging tables, building and updating the star schema, and reporting."""
