"""orderlake: a Spark-native batch and streaming ETL for marketplace order data.

The library reads the six landed datasets of an online marketplace (orders, order
lines, payments, customers, products, sellers), cleans and checks them, models them
as a star schema, keeps current-state and history tables by keyed merges, and
refreshes reporting metrics. Every operator is a function over DataFrames so that
Catalyst plans, prunes and distributes the work.
"""

__all__ = ["jobs"]
