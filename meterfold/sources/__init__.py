"""Readers and writers for line files, keyed tables, the text tree and the quarantine."""
