"""DataFrame operators that handle skewed keys."""
