"""Spark batch and streaming analytics for bike trips and taxi rides."""
