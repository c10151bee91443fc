"""Column expressions for delimited fields, timestamps, measures and text normalization."""
