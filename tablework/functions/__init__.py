"""Column-level conversions: warehouse types, decimals, date-times, tagged text, ML types."""
