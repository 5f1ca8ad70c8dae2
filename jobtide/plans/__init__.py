"""End-to-end jobs and reports over stored tables."""
