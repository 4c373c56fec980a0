"""DataFrame operators: each takes a ``Bank`` bundle and returns a DataFrame."""
