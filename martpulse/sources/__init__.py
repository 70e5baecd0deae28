"""Readers for the input tables and streams, and the idempotent sinks."""
