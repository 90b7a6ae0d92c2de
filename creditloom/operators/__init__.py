"""DataFrame transformations for any table with a binary (0/1) label."""
