"""The sync pipeline's steps, each implemented as a DataFrame transformation."""
