"""Tests for the keelson library."""
