"""DataFrame-to-DataFrame building blocks: windows, periods, payloads, merges and checks."""
