"""General ledger for all sources, mapped to the group chart of accounts."""
