"""Source-agnostic DataFrame operators for panel data, parameterized by column names."""
