"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late data is always accepted, so there are no watermarks. Cumulative results (first seen, sums) use
streaming aggregations; jobs that need earlier rows persist them in a stored table.
"""
