"""Batch plans that chain the operators into stored layers."""
