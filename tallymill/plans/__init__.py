"""Warehouse build plans and the load, build and reporting jobs."""
