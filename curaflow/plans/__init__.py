"""Whole jobs: read inputs, run the transforms, write the outputs, return a summary."""
