"""Batch jobs that chain operators and writes in an order that is safe to interrupt and rerun."""
