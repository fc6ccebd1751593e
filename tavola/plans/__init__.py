"""The queries, grouped by business area.

Every query is a pure function from DataFrames to a DataFrame: it triggers no
action and reads no path, so callers decide where tables come from and where
results go.  `tavola.jobs` binds them to feed folders and table stores.
"""
