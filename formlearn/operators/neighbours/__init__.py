"""Nearest-neighbour search and classification.

Neighbours are ordered by squared Euclidean distance rounded to nine decimals, then by `row_id`, so
results don't depend on partitioning or on which index is used.
"""
