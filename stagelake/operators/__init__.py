"""Domain-independent DataFrame transformations that tolerate data skew."""
