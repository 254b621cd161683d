"""Readers, writers and registration of stored tables."""
