"""Operators for preparing language-model training data, and their named jobs.

Nothing else in the library imports this subpackage.
"""
