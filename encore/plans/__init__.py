"""Named reports and batch jobs: each binds the landed tables of a folder to
the operators and returns a DataFrame."""
