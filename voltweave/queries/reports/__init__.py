"""Reports and models over the stored tables."""
