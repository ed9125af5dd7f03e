"""DataFrame -> DataFrame transformations over standing documents and formatted tables."""
