"""DataFrame transformations and estimators, independent of storage paths."""
