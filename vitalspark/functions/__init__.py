"""Functions of vitalspark."""
