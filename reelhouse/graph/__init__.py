"""Iterative algorithms on the bipartite graph of people and movies.

People are linked only to movies, never directly to each other, so the graph has one edge per
credit regardless of cast size.
"""
