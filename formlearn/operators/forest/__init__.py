"""Random forests stored as a table of nodes.

MLlib's random forest doesn't expose bootstrap samples, has no minimum split size, caps depth at 30
and gives partition-dependent results. Those limits rule out out-of-bag scoring, adding trees and
evaluating a parameter grid from a few fits, so this package trains its own trees, using
deterministic hashes instead of RNG state.
"""
