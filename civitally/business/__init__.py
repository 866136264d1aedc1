"""Reports on staff, products and orders."""
