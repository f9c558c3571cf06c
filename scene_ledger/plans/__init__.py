"""DataFrame transformations that plan changes without applying them. `jobs` commits the plans."""
