"""DataFrame -> DataFrame operators over the listing feed. Each works the
same on a batch table and on a stream, unless its docstring says otherwise."""
