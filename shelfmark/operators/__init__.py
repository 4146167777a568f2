"""Operators: the loader's steps and the catalog's graph, sketch, sampling and learning operators."""
