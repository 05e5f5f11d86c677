"""Streaming tables that are updated incrementally and always match their batch equivalents."""
