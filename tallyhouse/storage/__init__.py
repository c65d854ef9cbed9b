"""Storage layer: tables with atomic commits, the warehouse layout and scratch space."""
