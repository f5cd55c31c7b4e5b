"""Incremental versions of the landing audit, control totals and analysis jobs."""
