"""DataFrame transformations used to build the load jobs and analyses."""
