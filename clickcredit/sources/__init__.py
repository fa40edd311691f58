"""Readers: landed tables, dimensions, wire envelopes and topic streams."""
