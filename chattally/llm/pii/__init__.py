"""PII detection and redaction using fixed rules and a gradient-boosted span classifier."""
