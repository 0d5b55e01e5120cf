"""Published datasets, their dependencies, and the jobs that refresh and export them."""
