"""Reading and writing the bank's tables."""
