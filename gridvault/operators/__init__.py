"""Generic warehouse operators on DataFrames: merges, history lookups, keys, calendars, checks."""
