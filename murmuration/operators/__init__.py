"""DataFrame -> DataFrame building blocks and analytics."""
