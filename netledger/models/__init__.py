"""Machine learning models trained on the history tables."""
