"""The semantic layer: a declarative model of measures and dimensions, and tools to query it."""
