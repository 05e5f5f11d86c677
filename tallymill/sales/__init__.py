"""Invoiced sales, open orders, budget, backlog and related reports."""
