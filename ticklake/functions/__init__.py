"""Column expressions: JSON decoding rules, time alignment and candle aggregates."""
