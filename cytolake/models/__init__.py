"""Statistical models.

Each model is fitted from sums that Spark aggregates over all rows. Only a few small matrices are
collected to the driver, regardless of data size, and scoring is a column expression.
"""
