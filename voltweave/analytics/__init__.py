"""Batch reports. Input rows are counted as is and never implicitly deduplicated."""
