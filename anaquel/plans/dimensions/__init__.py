"""Product, store and customer dimensions of the star schema."""
