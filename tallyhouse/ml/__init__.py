"""A random-forest classifier: feature selection, training, storage and scoring."""
