"""DataFrame transformations that are independent of paths and table names."""
