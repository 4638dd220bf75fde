"""Read-only data quality checks for sources, staging and the star schema."""
