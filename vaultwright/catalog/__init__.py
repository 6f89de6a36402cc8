"""The data catalog: a hierarchy of collections, classifiers and attributes, updated by sync jobs."""
