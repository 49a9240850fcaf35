"""DataFrame operators over observations, vectors and models."""
