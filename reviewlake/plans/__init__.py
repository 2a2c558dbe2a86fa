"""Batch jobs that read from input paths, apply operators, and write or publish the results."""
