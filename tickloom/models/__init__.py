"""Train/test splitting, training, scoring and evaluation for next-close models."""
