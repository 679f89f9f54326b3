"""Operators of vitalspark."""
