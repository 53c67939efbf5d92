"""Idempotent writers that verify their output."""
