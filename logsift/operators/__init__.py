"""DataFrame-to-DataFrame building blocks.  Every function is lazy."""
