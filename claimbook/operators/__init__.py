"""DataFrame transformations: the pipeline stages and their shared helpers."""
