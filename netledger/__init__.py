"""A deduplicated daily history of network peering and routing pages, built on PySpark."""
