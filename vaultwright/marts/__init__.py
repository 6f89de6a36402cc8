"""Reporting marts: dimensions, point-in-time and bridge tables, and the revenue fact table."""
