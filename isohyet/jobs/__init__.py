"""Jobs that modify the cube store or the tile archive. Each can be interrupted at any point and safely rerun."""
