"""Schema-agnostic utilities for large, skewed tables."""
