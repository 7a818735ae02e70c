"""DataFrame transformations that build the catalog from raw responses."""
