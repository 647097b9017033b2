"""Predefined queries: functions that take a SparkSession and a folder of exports.

Each runs a plan, report or job against that folder and returns the result. Queries that write
tables use a temporary warehouse that lasts for the lifetime of the application; to persist the
tables, call the job with your own ``Warehouse``. ``sql/`` contains the equivalent plain SQL.
"""
