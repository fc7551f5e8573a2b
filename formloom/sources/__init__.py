"""Readers and writers for input tables, the warehouse and scratch storage."""
