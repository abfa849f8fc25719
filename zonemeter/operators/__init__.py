"""DataFrame transformations. They do not write tables, so they can be composed freely."""
