"""Master data for customers, suppliers, products and sales teams."""
