"""Utilities for reading input tables and for storing and exporting results."""
