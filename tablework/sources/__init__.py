"""Reads: named tables, views, SQL results, external files and partition ranges."""
