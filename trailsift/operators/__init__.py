"""DataFrame-to-DataFrame transformations. They do not read input paths or write results."""
