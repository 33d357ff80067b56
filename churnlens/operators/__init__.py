"""DataFrame-to-DataFrame operators of the churn study.

Operators never print, create sessions or read tables by name: they take
DataFrames and column names and return DataFrames, so they chain with
``DataFrame.transform`` and stay lazy until an action runs.
"""
