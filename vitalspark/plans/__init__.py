"""Plans of vitalspark."""
