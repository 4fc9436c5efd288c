"""Statistical models of scores and annotations.

Spark aggregates the data into a few sufficient statistics, the model is fitted to those, and its
predictions are applied as column expressions.
"""
