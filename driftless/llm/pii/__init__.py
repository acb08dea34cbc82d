"""PII detection and redaction: regexes generate candidate spans, boosted trees classify them."""
