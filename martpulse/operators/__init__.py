"""DataFrame -> DataFrame operators. Each takes typed input tables and returns a result."""
