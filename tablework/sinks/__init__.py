"""Loads: save modes, staged and direct writes, partitions, clustering and evolution."""
