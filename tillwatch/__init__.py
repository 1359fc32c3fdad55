"""Retail sales analytics on Spark, with monitoring and data governance."""
