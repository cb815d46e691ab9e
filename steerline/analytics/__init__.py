"""Batch reports on feeds, lines, vehicles and locations, implemented as DataFrame transformations."""
