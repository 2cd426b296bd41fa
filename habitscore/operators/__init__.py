"""DataFrame transformations that give exact results even when the data is heavily skewed towards one client."""
