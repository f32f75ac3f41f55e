"""Operators on a corpus: a DataFrame with a ``line`` column, where null lines are treated as blank.

Operators that list occurrences pass the other columns through. Counting operators take ``by``, a list of
grouping columns, and treat each group as a separate corpus.
"""
