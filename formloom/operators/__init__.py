"""Reusable DataFrame transformations. None of them modifies a warehouse.

Building a column expression costs one JVM call per node, so large expressions shared by all jobs
are built once and cached.
"""
