"""Sales history and clickstream analytics.

``sales`` always has one row per sale, as returned by :func:`tillhouse.operators.star.extract_sales`.
``transactions`` is the raw feed, including duplicate and redelivered rows.
"""
