"""Shared column expressions that keep calculations consistent across jobs."""
