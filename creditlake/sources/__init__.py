"""Table access, raw application files, published tables and clustered layouts."""
