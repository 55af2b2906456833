"""Writers for tables, exports and message feeds. All writes are idempotent."""
