"""DataFrame-to-DataFrame transformations used by the jobs, streams and named queries."""
