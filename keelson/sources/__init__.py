"""Declared schemas, readers for the input tables, and the warehouse that jobs write to."""
