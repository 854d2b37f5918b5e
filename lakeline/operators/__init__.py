"""Reusable relational operators built from Spark aggregations, joins and windows."""
