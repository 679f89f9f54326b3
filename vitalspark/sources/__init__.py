"""Sources of vitalspark."""
