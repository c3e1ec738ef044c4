"""Idempotent table and topic sinks: jobs can retry after a failure without duplicating rows."""
