"""Warehouse models: pure DataFrame transformations and their declarations."""
