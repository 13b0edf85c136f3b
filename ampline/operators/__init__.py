"""DataFrame -> DataFrame building blocks of the layered pipeline."""
