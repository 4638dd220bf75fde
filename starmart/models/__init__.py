"""Models trained on listening history and the catalogue."""
