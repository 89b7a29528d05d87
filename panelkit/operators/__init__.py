"""Domain-agnostic operators for sparse, hierarchical count panels, parameterized by column name."""
