"""Readers and decoders for warehouse tables, JSON exports, topics and boundary files."""
