"""Constraint violation reports for the stored tables and the feeds."""
