"""Column expressions that use only built-in Spark functions. Unparseable input yields null instead of raising."""
