"""Readers for the input tables, saved pages, CSV snapshots and run logs."""
