"""DataFrame operators: each takes and returns DataFrames and adds to one lazy plan."""
