"""Column expression helpers. Each accepts Columns or SQL expression strings and returns a Column."""
