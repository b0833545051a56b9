"""Whole jobs over a folder of tables, and the stores that incremental jobs update."""
