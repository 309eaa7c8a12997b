"""Jobs that bind the operators to the typed table readers, one function per query."""
