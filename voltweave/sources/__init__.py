"""Readers for stored tables, CSV deliveries and message feeds."""
