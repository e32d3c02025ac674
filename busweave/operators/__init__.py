"""DataFrame-in, DataFrame-out operators of the matching, inference and report stages."""
