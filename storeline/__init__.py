"""storeline: a Spark job library that turns raw retail feeds into a star schema.

Six delivered feeds (brands, categories, products, customers, a calendar and
order lines) are loaded into a bronze layer, cleaned into a silver layer and
published as a gold star schema, with current-state order lines, sales
reporting, data quality reports, streaming ingestion and co-purchase analytics
built on the same cleaning and pricing rules.
"""

__version__ = "0.1.0"
