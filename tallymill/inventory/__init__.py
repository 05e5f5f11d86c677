"""Inventory valuation, sales velocity and stock movement."""
