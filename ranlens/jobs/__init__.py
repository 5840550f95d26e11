"""Batch jobs that publish tables. Each takes its inputs and targets as arguments."""
