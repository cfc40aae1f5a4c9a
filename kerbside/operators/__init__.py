"""Skew-safe building blocks that Spark lacks: interval, spatial, ordered and graph operators."""
