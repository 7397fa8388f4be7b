"""Sales and pricing analytics by product, location and period."""
