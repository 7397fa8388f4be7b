"""Visit-to-purchase conversion and marketing attribution."""
