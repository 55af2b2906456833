"""Queries that replay archived data through a streaming job and return its output."""
