"""Batch jobs that orchestrate operators and table writes."""
