"""Column-level helpers: time text parsing, bucket labels, path parts, hashed draws."""
