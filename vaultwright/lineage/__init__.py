"""Column-level lineage: business model mappings, dependencies and mapping gaps."""
