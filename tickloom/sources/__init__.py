"""Readers and writers: input tables, JSON Lines, atomic commits, scratch space and HTTP."""
