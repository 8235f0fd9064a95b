"""Analytical reports on the star schema and the event log."""
