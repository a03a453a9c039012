"""Column expressions: canonical JSON, time parsing, exact money and tiers."""
