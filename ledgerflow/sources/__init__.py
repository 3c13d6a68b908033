"""Readers, landing and the raw record table."""
