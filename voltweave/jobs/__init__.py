"""End-to-end jobs that take input and output locations and can be run by a scheduler."""
