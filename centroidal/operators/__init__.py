"""DataFrame operators of the k-means pipeline."""
