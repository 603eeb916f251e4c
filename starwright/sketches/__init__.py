"""Approximate aggregations using fixed-size sketches, avoiding the shuffle cost of exact ones."""
