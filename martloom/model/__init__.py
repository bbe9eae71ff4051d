"""The product model: clean each feed, aggregate it by product and join it to the catalog.

Functions with a `within` argument process each group of those columns independently, so a single
query plan can handle multiple days of deliveries.
"""
