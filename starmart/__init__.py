"""Dimensional sales analytics on Spark.

A flat sales feed is typed and cleaned, reshaped into a star schema of six
dimensions and one fact table, checked, and summarised into marts and reports
that are published to two serving layouts.  Every step is a DataFrame plan
over the whole input; see ``starmart.jobs`` for the runnable jobs.
"""
