"""DataFrame operators: layouts, record framing and parsing, deltas, pairing,
ledger folds and integrity checks."""
