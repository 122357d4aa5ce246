"""Warehouse tables, their namespaces and their physical layouts."""
