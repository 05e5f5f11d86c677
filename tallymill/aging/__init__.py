"""Accounts receivable and payable aging, and payment discounts."""
