"""DataFrame -> DataFrame operators.  Column names are parameters where the
operator is generic; batch and streaming inputs are both accepted unless a
docstring says otherwise."""
