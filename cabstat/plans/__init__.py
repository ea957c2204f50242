"""The analyses: each takes trip and zone DataFrames and returns a lazy DataFrame."""
