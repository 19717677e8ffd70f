"""Models trained on product and order data."""
