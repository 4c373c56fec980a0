"""Column helpers: exact money arithmetic and text comparison rules."""
