"""Domestic and international employee tables. They contain personal data (PII) and are stored separately."""
