"""ledgerlane: payment-card transaction analytics on Spark.

Raw exports become a bronze table of text with lineage, a cleaned silver table
with calendar, rolling and distance features, gold aggregates, reporting views
and JSON exports; an authorization stream feeds streaming aggregates.
"""

__version__ = "0.1.0"
