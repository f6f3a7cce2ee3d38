"""Staging loaders and the two-layer warehouse store."""
