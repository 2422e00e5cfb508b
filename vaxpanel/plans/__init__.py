"""Job plans: each function builds one lazy result DataFrame from input DataFrames."""
