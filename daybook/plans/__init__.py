"""Batch reports and jobs, organised by domain."""
