"""shopwright: a Spark-native nightly ETL for a small online shop.

Raw customer, product, order and web-event feeds are standardised,
validated, deduplicated in file order, checked against their dimensions,
quarantined with a reason, merged into a star-schema warehouse, gated on
data quality and reported on -- all as DataFrame plans that Catalyst
optimises and that scale out with the data.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
