"""Batch jobs that read input, apply the operators and write the results."""
