"""DataFrame-to-DataFrame building blocks of the catalog and its streams."""
