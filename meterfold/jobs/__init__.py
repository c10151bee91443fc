"""Job entry points that read from and write to storage locations.

Each job takes a session and keyword arguments, writes its output and returns it. All jobs are
safe to rerun after an interruption at any point.
"""
