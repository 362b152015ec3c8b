"""Data sources and sinks: topics, tables, and the warehouse that catalogs them."""
