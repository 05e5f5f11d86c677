"""The group's financial cube: dimension hierarchies and the financial statements built from its facts."""
