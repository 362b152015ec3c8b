"""Audit, repair and maintenance jobs for the stored tables."""
