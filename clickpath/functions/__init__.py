"""Column expressions: tab fields, AES ids, strict times, JSON envelopes and row keys."""
