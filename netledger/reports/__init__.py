"""Reports on the landed pages and history tables."""
