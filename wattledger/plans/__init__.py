"""Idempotent jobs that read input tables, apply operators and keep a warehouse up to date."""
