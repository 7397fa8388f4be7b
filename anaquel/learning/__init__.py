"""Models trained on the sales history, each evaluated on an out-of-time holdout period."""
