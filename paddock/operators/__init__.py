"""Reusable table operators built from Spark windows, joins and aggregates."""
