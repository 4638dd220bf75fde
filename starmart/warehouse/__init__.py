"""Warehouse table definitions, column constraints, file layout and the store that applies them."""
