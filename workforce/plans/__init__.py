"""Runnable jobs over a folder of HR tables, and SQL entry points."""
