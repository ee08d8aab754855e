"""Daily operational dashboards on Spark.

Reads the inventory, order and customer sources, checks them against fixed
schemas, computes a day's counters and grouped breakdowns, nests them as
JSON-ready payloads and keeps one stored row per dashboard and day.
"""
