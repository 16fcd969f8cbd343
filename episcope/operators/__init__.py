"""DataFrame-to-DataFrame building blocks of the indicator queries."""
