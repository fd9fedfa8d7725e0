"""DataFrame operators: ordering, joins, ranking, changelog folds, windows and state."""
