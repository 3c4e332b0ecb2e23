"""DataFrame transformations that are independent of where tables are stored."""
