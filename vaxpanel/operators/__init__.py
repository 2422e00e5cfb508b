"""DataFrame operators: comparator, reshaping, panel windows, revisions."""
