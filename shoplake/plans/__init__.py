"""Runnable jobs. Each reads the shop's tables from a folder, applies the
operators with their documented parameters and returns a DataFrame."""
