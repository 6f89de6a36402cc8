"""Metadata-driven warehousing on Spark: catalog, Data Vault, marts and a semantic layer."""

__version__ = "0.1.0"
