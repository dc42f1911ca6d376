"""DataFrame-to-DataFrame transformations that do not depend on the system clock or file paths."""
