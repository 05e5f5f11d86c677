"""A Spark warehouse for a manufacturer that runs several ERP databases in several currencies."""
