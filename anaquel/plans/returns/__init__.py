"""Returns analytics by product, reason and supplier."""
