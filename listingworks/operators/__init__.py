"""DataFrame transformations. They do not write tables, though some checkpoint intermediate results."""
