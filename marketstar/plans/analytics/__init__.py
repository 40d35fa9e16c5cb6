"""Analyses over a published warehouse: each takes a ``Warehouse`` and returns a lazy DataFrame."""
