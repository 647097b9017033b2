"""Approximate nearest neighbour search by inner product, using multi-index hashing."""
