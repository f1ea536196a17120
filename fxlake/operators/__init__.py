"""Pure DataFrame transformations used to build the jobs. None of them writes data."""
