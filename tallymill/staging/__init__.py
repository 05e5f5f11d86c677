"""Staging layer: convert raw string tables to typed tables, with one output row per input row."""
