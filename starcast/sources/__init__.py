"""I/O for input tables, raw files, intermediate results and published outputs."""
