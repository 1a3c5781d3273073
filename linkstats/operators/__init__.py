"""DataFrame -> DataFrame building blocks of the link analytics."""
