"""Column expressions for edge-list lines, clustering formulas, UTC dates and seeded randomness."""
