"""DataFrame operators: each takes DataFrames holding every ticker and returns one."""
