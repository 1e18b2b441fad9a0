"""Keelson: a game-telemetry warehouse and its KPIs as PySpark jobs.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators``
provides reusable DataFrame transformations, and ``plans`` and ``streaming`` build jobs from them.
"""
