"""DataFrame transformations keyed by network."""
