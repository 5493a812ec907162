"""Query plan helpers that limit task size: sliced windows, salted joins and scratch tables."""
