"""Batch jobs that update a warehouse. Each is a plain function that any scheduler can call."""
