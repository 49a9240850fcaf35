"""Readers that shape input tables into observations.

An observation is a row key, a ``label double`` and ``feats``, an array of
``struct(feature_id int, value string)`` pairs.  A missing value is the empty
category ``''``, never NULL.  Every reader yields distinct pairs per row
(positional layouts hold each position once; the others de-duplicate inside
each row), so operators need not de-duplicate again.
"""
