"""Readers, writers and table storage for jobs."""
