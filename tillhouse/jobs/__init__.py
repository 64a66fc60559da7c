"""Batch jobs that write to the warehouse. Each runs in a transaction, so its changes are applied atomically."""
