"""Queries that load, write or merge tables and return the stored data."""
