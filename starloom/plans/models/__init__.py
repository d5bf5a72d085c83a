"""Models trained on reviews and orders, each evaluated on held-out rows."""
