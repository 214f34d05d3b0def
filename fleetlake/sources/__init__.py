"""Readers, loaders, sinks and catalog tables."""
