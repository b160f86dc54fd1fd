"""I/O for input tables, the cube store, the tile archive, downloads and file formats."""
