"""Change data capture (CDC) replication: decoding, applying, publishing and consuming change topics."""
