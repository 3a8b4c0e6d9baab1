"""Spark jobs that turn saved property-listing pages into a clean table, a warehouse and market reports."""
