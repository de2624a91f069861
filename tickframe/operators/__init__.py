"""DataFrame transformations. None write output tables, but some materialize intermediate results in scratch space."""
