"""Reports on the catalog and its source feed, implemented as DataFrame transformations."""
