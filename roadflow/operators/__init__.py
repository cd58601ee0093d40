"""DataFrame transformations of the traffic feeds."""
