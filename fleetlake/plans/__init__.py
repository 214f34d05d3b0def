"""Whole jobs: read the inputs, run the operators and write the layers."""
