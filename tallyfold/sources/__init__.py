"""File and table readers, output publishing, and incrementally updated tables."""
