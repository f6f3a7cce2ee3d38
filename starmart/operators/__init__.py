"""Reusable DataFrame operators: keys, star joins, profiles, sketches, graphs, models."""
