"""Batch jobs that combine the operators and publish their results to the table store."""
