"""Boosted-tree models of finishing position: features, training, tuning and evaluation."""
