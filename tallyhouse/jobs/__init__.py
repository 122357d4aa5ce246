"""Batch jobs that modify warehouse tables."""
