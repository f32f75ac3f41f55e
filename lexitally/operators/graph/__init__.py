"""Operators on the token graph, where vertices are tokens and edges connect adjacent tokens."""
